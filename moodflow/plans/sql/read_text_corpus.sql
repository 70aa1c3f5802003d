-- Every physical line as one message, one trailing carriage return removed.
SELECT line_id, file_name, line_no,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
FROM corpus_lines
