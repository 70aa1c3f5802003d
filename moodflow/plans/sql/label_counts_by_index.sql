-- Rows per (index, label) over every index, with the label's share of its index.
WITH counts AS (
    SELECT index_name, struct_extract(sentiment, '_1') AS label, count(*) AS n
    FROM sentiment_docs
    GROUP BY ALL
)
SELECT index_name, label, n,
       n / sum(n) OVER (PARTITION BY index_name) AS share,
       starts_with(index_name, 'sentiment') AS in_view
FROM counts
