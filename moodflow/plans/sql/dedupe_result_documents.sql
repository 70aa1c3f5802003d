-- One document per content (index, text, label, timing, arrival; nulls equal), smallest id, copy count.
SELECT min(doc_id) AS doc_id, index_name, data,
       struct_extract(sentiment, '_1') AS label, struct_extract(sentiment, '_2') AS inference_ms,
       approximateArrivalTimestamp AS arrival_ms, count(*) AS copies
FROM sentiment_docs
GROUP BY index_name, data, sentiment IS NULL, struct_extract(sentiment, '_1'),
         struct_extract(sentiment, '_2'), approximateArrivalTimestamp
