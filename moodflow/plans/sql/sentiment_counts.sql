-- Valid documents per label: top five by count (label ascending on ties), the rest as Other.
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
    WHERE arrival_ms >= 1 AND label IS NOT NULL GROUP BY label
),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, label ASC) AS rk FROM counts)
SELECT label, false AS is_other, n FROM ranked WHERE rk <= 5
UNION ALL
SELECT NULL, true, CAST(sum(n) AS BIGINT) FROM ranked WHERE rk > 5 HAVING count(*) > 0
