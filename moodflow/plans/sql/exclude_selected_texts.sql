-- Documents whose text is not selected (null texts kept); the selection as in filter_selected_texts.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
),
selected AS (
    SELECT text FROM (
        SELECT text, count(*) AS n FROM docs WHERE text IS NOT NULL
        GROUP BY text ORDER BY n DESC, text ASC LIMIT 1
    )
    UNION SELECT '"It ships today."'
)
SELECT * FROM docs WHERE text IS NULL OR text NOT IN (SELECT text FROM selected)
