-- The four findings as one message table, repeats kept.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), dup AS (
  SELECT count(*) AS n, min(ref) AS r,
         string_agg(account_id, ', ' ORDER BY account_id) AS ids,
         string_agg(account_name, ', ' ORDER BY account_id) AS names
  FROM refs GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
)
SELECT 'warning' AS message_type,
       'Reference and account type of CRM account do not match: ' || name || ' (' || id || ')' AS message
FROM crm_accounts
WHERE strpos(lower(description), 'kundennummer:') > 0 AND lower(rtrim(type, ' ')) <> 'customer'
UNION ALL
SELECT 'error', CAST(n AS VARCHAR) || ' CRM accounts refer to the same billing contact ' || r || ': ' || names || ' (' || ids || ')'
FROM dup
UNION ALL
SELECT 'info', 'CRM account has no reference to a billing contact: ' || name || ' (' || id || ')'
FROM crm_accounts
WHERE description IS NOT NULL AND strpos(lower(description), 'kundennummer:') = 0
UNION ALL
SELECT 'error', 'CRM account has invalid reference to billing contact: ' || account_name || ' (' || account_id || ') -> ' || ref
FROM refs
WHERE NOT EXISTS (
  SELECT 1 FROM contacts c
  WHERE lower(rtrim(c.dtype, ' ')) = 'debitor'
    AND lower(rtrim(c.customernumber, ' ')) = lower(rtrim(refs.ref, ' ')))
