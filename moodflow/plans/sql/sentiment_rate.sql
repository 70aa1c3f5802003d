-- Per-minute label rates over the saved day [2026-09-15, 2026-09-16), top five and Other.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
),
counts AS (
    SELECT label, count(*) AS n FROM docs
    WHERE arrival_ms >= 1 AND label IS NOT NULL
      AND arrival_ms >= epoch_ms(TIMESTAMP '2026-09-15 00:00:00')
      AND arrival_ms < epoch_ms(TIMESTAMP '2026-09-16 00:00:00')
    GROUP BY label
),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, label ASC) AS rk FROM counts),
merged AS (
    SELECT label, false AS is_other, n FROM ranked WHERE rk <= 5
    UNION ALL
    SELECT NULL, true, sum(n) FROM ranked WHERE rk > 5 HAVING count(*) > 0
)
SELECT label, is_other, CAST(n AS DOUBLE) / 1440.0 AS per_minute FROM merged
