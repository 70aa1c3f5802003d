-- Ten partition keys with the most stream records, the rest merged, with shares of all records.
WITH counts AS (
    SELECT partition_key, any_value(shard_id) AS shard_id, count(*) AS n
    FROM stream_messages GROUP BY partition_key
),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, partition_key ASC) AS rk FROM counts),
merged AS (
    SELECT partition_key, shard_id, false AS is_other, n FROM ranked WHERE rk <= 10
    UNION ALL
    SELECT NULL, NULL, true, CAST(sum(n) AS BIGINT) FROM ranked WHERE rk > 10 HAVING count(*) > 0
)
SELECT *, n / (SELECT count(*) FROM stream_messages) AS share FROM merged
