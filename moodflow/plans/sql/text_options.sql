-- Distinct stored texts starting with '"Just' in the slider week, with counts, text descending.
WITH docs AS (
    SELECT doc_id, index_name, data AS text,
           struct_extract(sentiment, '_1') AS label,
           struct_extract(sentiment, '_2') AS inference_ms,
           approximateArrivalTimestamp AS arrival_ms
    FROM sentiment_docs
    WHERE starts_with(index_name, 'sentiment')
)
SELECT text, count(*) AS n FROM docs
WHERE arrival_ms BETWEEN epoch_ms(TIMESTAMP '2026-09-08 00:00:00')
                     AND epoch_ms(TIMESTAMP '2026-09-14 23:59:59.999')
  AND starts_with(text, '"Just')
GROUP BY text ORDER BY text DESC
