-- Posts not flagged as retweets; a missing flag keeps the post.
WITH posts AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, post.id AS post_id, post.text AS text,
           post.lang AS lang, post.is_retweet AS is_retweet, post.created_at AS created_at,
           fetched_ts AS arrival_ts, http_status
    FROM (
        SELECT page_id, fetched_ts, http_status,
               unnest(generate_series(0, len(data) - 1)) AS position, unnest(data) AS post
        FROM search_pages
    )
)
SELECT page_id, position, post_id, text, lang, is_retweet, created_at, arrival_ts FROM posts WHERE NOT coalesce(is_retweet, false)
