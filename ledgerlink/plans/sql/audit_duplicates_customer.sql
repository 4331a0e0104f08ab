-- Numbers referenced by two or more accounts, with names and ids in id order.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), g AS (
  SELECT count(*) AS n, min(ref) AS r,
         string_agg(account_id, ', ' ORDER BY account_id) AS ids,
         string_agg(account_name, ', ' ORDER BY account_id) AS names
  FROM refs GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
)
SELECT r AS ref, n AS accounts, 'error' AS message_type,
       CAST(n AS VARCHAR) || ' CRM accounts refer to the same ledger customer ' || r || ': ' || names || ' (' || ids || ')' AS message
FROM g
