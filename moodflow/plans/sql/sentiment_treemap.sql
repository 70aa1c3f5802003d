-- Treemap: five labels by non-null arrival count, three texts in each, Other at both levels.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
),
pairs AS (
    SELECT label, text, count(arrival_ms) AS n FROM docs WHERE label IS NOT NULL GROUP BY ALL
),
labels AS (
    SELECT label, row_number() OVER (ORDER BY sum(n) DESC, label ASC) AS rk FROM pairs GROUP BY label
),
bucketed AS (
    SELECT CASE WHEN l.rk <= 5 THEN p.label END AS label, l.rk > 5 AS label_other, p.text,
           CAST(sum(p.n) AS BIGINT) AS n
    FROM pairs p JOIN labels l USING (label)
    WHERE p.text IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label, label_other ORDER BY n DESC, text ASC) AS rk FROM bucketed
),
leaves AS (
    SELECT label, label_other, text, false AS text_other, n FROM ranked WHERE rk <= 3
    UNION ALL
    SELECT label, label_other, NULL, true, CAST(sum(n) AS BIGINT) FROM ranked WHERE rk > 3
    GROUP BY label, label_other
)
SELECT *, n / sum(n) OVER () AS share FROM leaves
