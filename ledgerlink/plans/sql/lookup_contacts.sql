-- Debtor contact of each winning customer number that exactly one debtor carries.
WITH refs AS (
  SELECT id AS account_id, trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn FROM refs
  ) WHERE rn = 1
), m AS (
  SELECT c.id AS contact_id, w.account_id, w.ref, count(*) OVER (PARTITION BY lower(rtrim(w.ref, ' '))) AS n
  FROM w JOIN contacts c
    ON lower(rtrim(c.dtype, ' ')) = 'debitor' AND lower(rtrim(c.customernumber, ' ')) = lower(rtrim(w.ref, ' '))
)
SELECT contact_id, account_id, ref FROM m
WHERE n = 1
