-- Documents in the data view; null when there are none.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
)
SELECT nullif(count(*), 0) AS n FROM docs
