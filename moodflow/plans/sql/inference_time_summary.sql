-- Per index: rows, timed rows, min, max, mean and nearest-rank percentiles of inference milliseconds.
WITH flat AS (SELECT index_name, struct_extract(sentiment, '_2') AS ms FROM sentiment_docs),
basic AS (
    SELECT index_name, count(*) AS n_docs, count(ms) AS n_timed, min(ms) AS min_ms, max(ms) AS max_ms,
           avg(ms) AS mean_ms
    FROM flat GROUP BY index_name
),
ranked AS (
    SELECT index_name, ms, row_number() OVER (PARTITION BY index_name ORDER BY ms) AS rk,
           count(*) OVER (PARTITION BY index_name) AS n
    FROM flat WHERE ms IS NOT NULL
),
pct AS (
    SELECT index_name,
           min(ms) FILTER (WHERE rk >= ceil(0.50 * n)) AS p50_ms,
           min(ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95_ms,
           min(ms) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99_ms
    FROM ranked GROUP BY index_name
)
SELECT b.*, p.p50_ms, p.p95_ms, p.p99_ms FROM basic b LEFT JOIN pct p USING (index_name)
