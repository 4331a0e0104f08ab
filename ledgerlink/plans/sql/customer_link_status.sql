-- Every account's customer link classified.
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
