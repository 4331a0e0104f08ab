-- The account snapshot with each account's latest edit applied; deletes drop the account.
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
)
SELECT * FROM cur
