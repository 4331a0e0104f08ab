-- Lines containing the words of 'nuts m4' in order, case-insensitively.
WITH hdr AS (SELECT min(line_no) AS h FROM catalog_lines),
lines AS (SELECT line_no, line FROM catalog_lines WHERE line_no > (SELECT h FROM hdr))
SELECT line_no, line FROM lines WHERE regexp_matches(line, '(?is)nuts.*m4')
