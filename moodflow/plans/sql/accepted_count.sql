-- Posts on successful pages that pass the language, topic and retweet checks.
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
SELECT count(*) AS n FROM posts
WHERE http_status = 200 AND lang = 'en' AND NOT coalesce(is_retweet, false) AND regexp_matches(text, '(?i)(?:^|[^\p{L}\p{N}_])(?:#onArm|@Arm|#Arm|#GenAI)(?:$|[^\p{L}\p{N}_])')
