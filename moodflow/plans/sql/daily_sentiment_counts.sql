-- Valid documents per UTC day of arrival and label.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
)
SELECT CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS day, label, count(*) AS n
FROM docs WHERE arrival_ms >= 1 AND label IS NOT NULL
GROUP BY ALL
