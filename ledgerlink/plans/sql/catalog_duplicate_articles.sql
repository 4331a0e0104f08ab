-- Article ids on two or more lines, with their line numbers and distinct prices.
WITH hdr AS (SELECT min(line_no) AS h FROM catalog_lines),
lines AS (SELECT line_no, line FROM catalog_lines WHERE line_no > (SELECT h FROM hdr)), p AS (
  SELECT line_no, coalesce(string_split(line, ';')[1], '') AS article_id, coalesce(string_split(line, ';')[3], '') AS price FROM lines
)
SELECT article_id, count(*) AS lines, list(line_no ORDER BY line_no) AS line_nos, list(DISTINCT price ORDER BY price) AS prices
FROM p WHERE article_id <> '' GROUP BY article_id HAVING count(*) > 1
