-- 10,000 seeded draws with replacement: draw i takes line md5('replay:' || i)[0:8] mod N, lines in id order.
WITH lines AS (
    SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
           row_number() OVER (ORDER BY line_id) - 1 AS idx
    FROM corpus_lines
),
draws AS (
    SELECT range AS draw,
           CAST(('0x' || substr(md5('replay:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT)
               % (SELECT count(*) FROM lines) AS idx
    FROM range(10000)
)
SELECT d.draw, l.line_id, l.text FROM draws d JOIN lines l USING (idx)
