-- Fifty texts by latest arrival, three labels in each by latest arrival, Other at both levels.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
),
pairs AS (SELECT text, label, max(arrival_ms) AS last_ms FROM docs WHERE text IS NOT NULL GROUP BY ALL),
texts AS (
    SELECT text, row_number() OVER (ORDER BY max(last_ms) DESC NULLS LAST, text ASC) AS rk
    FROM pairs GROUP BY text
),
bucketed AS (
    SELECT CASE WHEN t.rk <= 50 THEN p.text END AS text, t.rk > 50 AS text_other, p.label,
           max(p.last_ms) AS last_ms
    FROM pairs p JOIN texts t USING (text)
    WHERE p.label IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY text, text_other ORDER BY last_ms DESC NULLS LAST, label ASC) AS rk
    FROM bucketed
)
SELECT text, text_other, label, false AS label_other, last_ms FROM ranked WHERE rk <= 3
UNION ALL
SELECT text, text_other, NULL, true, max(last_ms) FROM ranked WHERE rk > 3 GROUP BY text, text_other
