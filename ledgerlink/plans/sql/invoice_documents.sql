-- Customer invoices with their lines and totals.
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
), l AS (
  SELECT invoice_guid, request_id, parts[1] || ' - ' || coalesce(parts[2], '') AS text, quantity,
         CASE WHEN regexp_full_match(parts[3], '[0-9]{1,12}(,[0-9]{2})?') THEN CAST(replace(parts[3], ',', '.') AS DECIMAL(14,2)) END AS price,
         CASE WHEN regexp_full_match(trim(parts[5], ' '), '[0-9]{1,2}') THEN CAST(trim(parts[5], ' ') AS INT) END AS rate,
         CAST(quantity AS DECIMAL(19,0)) * price AS amount
  FROM s WHERE status = 'ok' AND NOT dry_run
), d AS (
  SELECT invoice_guid, list({'text': text, 'quantity': quantity, 'price': price, 'rate': rate, 'amount': amount} ORDER BY request_id) AS lines,
         CASE WHEN count(*) = count(price + rate) THEN sum(amount) END AS net,
         CASE WHEN count(*) = count(price + rate) THEN CAST(sum(CAST(amount * 100 AS HUGEINT) * rate) AS HUGEINT) END AS taxed
  FROM l GROUP BY invoice_guid
), t AS (
  SELECT *, CAST((taxed + 50) // 100 AS DECIMAL(38,2)) / 100 AS tax FROM d
)
SELECT i.guid, i.id, i.date_opened, c.addr_name AS recipient, c.addr_addr1 AS address1, c.addr_addr2 AS address2,
       c.addr_addr3 AS address3, c.addr_addr4 AS address4, lines, net, tax, net + tax AS gross
FROM t JOIN invoices i ON i.guid = t.invoice_guid AND i.owner_type = 2
LEFT JOIN ledger_customers c ON c.guid = i.owner_guid
