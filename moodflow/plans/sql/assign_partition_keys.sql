-- Five-letter keys from md5('search:' || post_id), written in base 26; shard from the key's md5.
WITH posts AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, post.id AS post_id, post.text AS text,
           post.lang AS lang, post.is_retweet AS is_retweet, post.created_at AS created_at,
           fetched_ts AS arrival_ts, http_status
    FROM (
        SELECT page_id, fetched_ts, http_status,
               unnest(generate_series(0, len(data) - 1)) AS position, unnest(data) AS post
        FROM search_pages
    )
),
hashed AS (
    SELECT *, CAST(('0x' || substr(md5('search:' || post_id), 1, 8)) AS BIGINT) % 11881376 AS v
    FROM posts WHERE post_id IS NOT NULL
),
keyed AS (
    SELECT *, chr(97 + CAST((v // 456976) % 26 AS INTEGER)) || chr(97 + CAST((v // 17576) % 26 AS INTEGER))
              || chr(97 + CAST((v // 676) % 26 AS INTEGER)) || chr(97 + CAST((v // 26) % 26 AS INTEGER))
              || chr(97 + CAST(v % 26 AS INTEGER)) AS partition_key
    FROM hashed
)
SELECT page_id, position, post_id, text, lang, is_retweet, created_at, arrival_ts, partition_key,
       CASE WHEN substr(md5(partition_key), 1, 1) < '8' THEN 0 ELSE 1 END AS shard
FROM keyed
