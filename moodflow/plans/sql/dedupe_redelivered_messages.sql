-- One record per stream position: earliest landing, then earliest arrival, then smallest payload.
SELECT seq_no, shard_id, partition_key, data, arrival_ts, landed_ts FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shard_id, seq_no
        ORDER BY landed_ts, arrival_ts NULLS LAST, data NULLS LAST
    ) AS rk
    FROM stream_messages
) WHERE rk = 1
