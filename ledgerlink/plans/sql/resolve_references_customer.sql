-- Ledger rows paired with the winning account of their number.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn FROM refs
  ) WHERE rn = 1
)
SELECT t.guid, t.id AS ledger_id, w.account_id, w.ref
FROM ledger_customers t JOIN winners w ON lower(rtrim(t.id, ' ')) = lower(rtrim(w.ref, ' '))
