-- The article that each article shares most invoices with.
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
m AS (SELECT pat.request_id, lines.line_no, lines.line FROM pat JOIN lines ON regexp_matches(lines.line, pat.p)),
cnt AS (SELECT request_id, count(*) AS n FROM m GROUP BY request_id),
rk AS (SELECT request_id, line_no, line, row_number() OVER (PARTITION BY request_id ORDER BY line_no) AS place FROM m),
q AS (
  SELECT request_id,
         CASE WHEN quantity IS NULL THEN 1
              WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity
  FROM article_requests
),
s0 AS (
  SELECT r.request_id, r.pick, r.autocomplete, r.dry_run, r.invoice_guid, r.search_term, q.quantity,
         coalesce(c.n, 0) AS n,
         CASE WHEN q.quantity IS NULL THEN 'invalid_quantity'
              WHEN coalesce(c.n, 0) = 0 THEN 'no_match'
              WHEN c.n = 1 THEN 'ok'
              WHEN r.pick BETWEEN 1 AND c.n THEN 'ok'
              ELSE 'nothing_selected' END AS status
  FROM article_requests r JOIN q USING (request_id) LEFT JOIN cnt c USING (request_id)
),
s AS (
  SELECT s0.*, rk.line_no, rk.line,
         string_split(rk.line, ';') AS parts
  FROM s0 LEFT JOIN rk ON rk.request_id = s0.request_id AND s0.status = 'ok'
                       AND rk.place = CASE WHEN s0.n = 1 THEN 1 ELSE s0.pick END
), sold AS (
  SELECT DISTINCT invoice_guid, parts[1] AS article_id FROM s
  WHERE status = 'ok' AND NOT dry_run AND invoice_guid IS NOT NULL AND parts[1] <> ''
), pairs AS (
  SELECT a.article_id, b.article_id AS companion_id, count(*) AS together
  FROM sold a JOIN sold b USING (invoice_guid) WHERE a.article_id <> b.article_id GROUP BY ALL
), counts AS (SELECT article_id, count(*) AS invoices FROM sold GROUP BY ALL)
SELECT article_id, invoices, companion_id, together FROM pairs JOIN counts USING (article_id)
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY together DESC, companion_id) = 1
