-- Earliest and latest arrival (epoch ms) in the data view.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
)
SELECT min(arrival_ms) AS min_ms, max(arrival_ms) AS max_ms FROM docs
