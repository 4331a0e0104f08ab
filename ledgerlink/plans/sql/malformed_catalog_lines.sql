-- Lines whose shape differs from the header's.
WITH hdr AS (SELECT min(line_no) AS h FROM catalog_lines),
lines AS (SELECT line_no, line FROM catalog_lines WHERE line_no > (SELECT h FROM hdr)), hf AS (
  SELECT len(string_split(line, ';')) AS hn FROM catalog_lines WHERE line_no = (SELECT h FROM hdr)
), p AS (SELECT line_no, line, string_split(line, ';') AS parts FROM lines)
SELECT line_no,
  CASE WHEN line = '' THEN 'empty_line'
       WHEN len(parts) <> (SELECT hn FROM hf) THEN 'field_count'
       WHEN parts[1] = '' THEN 'empty_id'
       WHEN parts[3] = '' THEN 'empty_price' END AS issue,
  CAST(len(parts) AS INTEGER) AS fields
FROM p
WHERE line = '' OR len(parts) <> (SELECT hn FROM hf) OR parts[1] = '' OR parts[3] = ''
