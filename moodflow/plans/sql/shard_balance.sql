-- Records per shard and landing day, the day's share, and rows of the day's hottest key.
WITH days AS (
    SELECT shard_id, CAST(landed_ts AS DATE) AS day, partition_key FROM stream_messages
),
key_counts AS (SELECT day, partition_key, count(*) AS n FROM days GROUP BY ALL),
hot AS (
    SELECT day, partition_key FROM (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, partition_key ASC) AS rk
        FROM key_counts
    ) WHERE rk = 1
)
SELECT d.shard_id, d.day, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY d.day) AS share,
       count(*) FILTER (WHERE d.partition_key = h.partition_key) AS hot_n
FROM days d JOIN hot h USING (day)
GROUP BY d.shard_id, d.day
