-- Documents arriving within the slider week, both ends inclusive.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
)
SELECT * FROM docs
WHERE arrival_ms BETWEEN epoch_ms(TIMESTAMP '2026-09-08 00:00:00')
                     AND epoch_ms(TIMESTAMP '2026-09-14 23:59:59.999')
