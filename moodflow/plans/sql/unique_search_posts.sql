-- Each post id once, fields from its earliest fetch (then smallest page, then place), with its fetch count.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY arrival_ts, page_id, position) AS rk,
           count(*) OVER (PARTITION BY post_id) AS times_fetched
    FROM posts WHERE post_id IS NOT NULL
)
SELECT post_id, text, lang, is_retweet, created_at, arrival_ts AS first_fetched_ts, times_fetched
FROM ranked WHERE rk = 1
