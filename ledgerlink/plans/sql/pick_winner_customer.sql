-- Per number group, the account with the smallest id and the group size.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn,
         count(*) OVER (PARTITION BY lower(rtrim(ref, ' '))) AS accounts
  FROM refs
)
SELECT account_id, account_name, ref, accounts FROM ranked WHERE rn = 1
