-- Hits per request, 0 when none.
WITH hdr AS (SELECT min(line_no) AS h FROM catalog_lines),
lines AS (SELECT line_no, line FROM catalog_lines WHERE line_no > (SELECT h FROM hdr)),
req AS (
  SELECT *, list_filter(string_split(coalesce(search_term, ''), ' '), lambda w: w <> '') AS words
  FROM article_requests
),
pat AS (
  SELECT request_id,
         '(?is)' || array_to_string(list_transform(words, lambda w: regexp_replace(w, '([!-/:-@\[-`{-~])', '\\\1', 'g')), '.*') AS p
  FROM req
),
m AS (SELECT pat.request_id, lines.line_no, lines.line FROM pat JOIN lines ON regexp_matches(lines.line, pat.p))
SELECT r.request_id, (SELECT count(*) FROM m WHERE m.request_id = r.request_id) AS n_matches
FROM article_requests r
