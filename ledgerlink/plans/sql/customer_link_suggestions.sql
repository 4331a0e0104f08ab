-- The most similar ledger customer by name for each badly linked account.
WITH status AS (
  WITH refs AS (
    SELECT id AS account_id, name AS account_name,
           trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
    FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
  ), g AS (
    SELECT lower(rtrim(ref, ' ')) AS k, min(account_id) AS first_id FROM refs GROUP BY 1
  ), t AS (
    SELECT lower(rtrim(id, ' ')) AS k, count(*) AS n FROM ledger_customers GROUP BY 1
  )
  SELECT a.id AS account_id, r.ref,
    CASE WHEN a.description IS NULL THEN 'no_description'
         WHEN r.account_id IS NULL THEN 'untagged'
         WHEN coalesce(t.n, 0) = 0 THEN 'dangling'
         WHEN a.id <> g.first_id THEN 'duplicate_loser'
         ELSE 'linked' END AS status,
    coalesce(t.n, 0) AS ledger_guids,
    (r.account_id IS NOT NULL AND a.type IS NOT NULL AND lower(rtrim(a.type, ' ')) <> 'customer') AS type_mismatch
  FROM crm_accounts a
  LEFT JOIN refs r ON r.account_id = a.id
  LEFT JOIN g ON g.k = lower(rtrim(r.ref, ' '))
  LEFT JOIN t ON t.k = lower(rtrim(r.ref, ' '))
), a AS (
  SELECT id AS account_id, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS w
  FROM crm_accounts WHERE id IN (SELECT account_id FROM status WHERE status IN ('no_description', 'untagged', 'dangling'))
), c AS (
  SELECT guid, id, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS w FROM ledger_customers
), pairs AS (
  SELECT account_id, guid, id, len(list_intersect(a.w, c.w)) AS n, len(a.w) + len(c.w) - n AS u
  FROM a JOIN c ON list_has_any(a.w, c.w)
), best AS (
  SELECT *, n / u AS similarity, rank() OVER (PARTITION BY account_id ORDER BY n / u DESC) AS r FROM pairs WHERE n / u >= 0.6
), linked AS (
  SELECT lower(rtrim(ref, ' ')) AS k FROM status WHERE ref IS NOT NULL
)
SELECT account_id, min(guid) AS guid, arg_min(id, guid) AS ledger_id, min(similarity) AS similarity, count(*) AS candidates,
       lower(rtrim(arg_min(id, guid), ' ')) IN (SELECT k FROM linked) AS linked
FROM best WHERE r = 1 GROUP BY account_id
