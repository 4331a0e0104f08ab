-- The customer audit over the accounts kept current from the change feed.
WITH de AS (SELECT DISTINCT * FROM account_edits),
lastedit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY edit_id DESC) AS rn FROM de) WHERE rn = 1
),
firstedit AS (SELECT account_id, arg_min(modified_at, edit_id) AS first_modified FROM de GROUP BY account_id),
cur AS (
  SELECT a.* FROM crm_accounts a WHERE a.id NOT IN (SELECT account_id FROM lastedit)
  UNION ALL
  SELECT l.account_id, l.name, coalesce(a.deleted, false), l.type, l.description,
         l.billing_address_street, l.billing_address_postal_code, l.billing_address_city,
         l.billing_address_state, l.billing_address_country,
         l.shipping_address_street, l.shipping_address_postal_code, l.shipping_address_city,
         l.shipping_address_state, l.shipping_address_country,
         CASE WHEN a.id IS NOT NULL THEN a.created_at ELSE f.first_modified END, l.modified_at
  FROM lastedit l JOIN firstedit f USING (account_id) LEFT JOIN crm_accounts a ON a.id = l.account_id
  WHERE l.action <> 'delete'
),
refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM cur WHERE strpos(lower(description), 'kundennummer:') > 0
), dup AS (
  SELECT count(*) AS n, min(ref) AS r,
         string_agg(account_id, ', ' ORDER BY account_id) AS ids,
         string_agg(account_name, ', ' ORDER BY account_id) AS names
  FROM refs GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
)
SELECT 'warning' AS message_type,
       'Reference and account type of CRM account do not match: ' || name || ' (' || id || ')' AS message
FROM cur
WHERE strpos(lower(description), 'kundennummer:') > 0 AND lower(rtrim(type, ' ')) <> 'customer'
UNION ALL
SELECT 'error', CAST(n AS VARCHAR) || ' CRM accounts refer to the same ledger customer ' || r || ': ' || names || ' (' || ids || ')'
FROM dup
UNION ALL
SELECT 'info', 'CRM account has no reference to a ledger customer: ' || name || ' (' || id || ')'
FROM cur
WHERE description IS NOT NULL AND strpos(lower(description), 'kundennummer:') = 0
UNION ALL
SELECT 'error', 'CRM account has invalid reference to ledger customer: ' || account_name || ' (' || account_id || ') -> ' || ref
FROM refs
WHERE NOT EXISTS (SELECT 1 FROM ledger_customers t WHERE lower(rtrim(t.id, ' ')) = lower(rtrim(refs.ref, ' ')))
