-- The parsed article lines in file order, header removed.
WITH hdr AS (SELECT min(line_no) AS h FROM catalog_lines),
lines AS (SELECT line_no, line FROM catalog_lines WHERE line_no > (SELECT h FROM hdr)), p AS (SELECT line_no, string_split(line, ';') AS parts FROM lines)
SELECT line_no, coalesce(parts[1], '') AS article_id, coalesce(parts[2], '') AS description,
       coalesce(parts[3], '') AS price, array_to_string(parts[4:], ';') AS rest
FROM p
