-- The vendor sync over the accounts kept current from the change feed.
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
         trim(substr(description, strpos(lower(description), 'lieferantennummer:') + 18, 7), ' ') AS ref, a.*
  FROM cur a WHERE strpos(lower(description), 'lieferantennummer:') > 0
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn FROM refs
  ) WHERE rn = 1
)
SELECT v.guid, v.name, v.id, v.notes, v.active, v.currency,
  CASE WHEN w.account_id IS NULL THEN v.addr_name ELSE w.account_name END AS addr_name,
  CASE WHEN w.account_id IS NULL THEN v.addr_addr1 ELSE w.billing_address_street END AS addr_addr1,
  CASE WHEN w.account_id IS NULL THEN v.addr_addr2 ELSE w.billing_address_postal_code || ' ' || w.billing_address_city END AS addr_addr2,
  CASE WHEN w.account_id IS NULL THEN v.addr_addr3 ELSE w.billing_address_state END AS addr_addr3,
  CASE WHEN w.account_id IS NULL THEN v.addr_addr4 ELSE w.billing_address_country END AS addr_addr4,
  v.addr_email
FROM ledger_vendors v LEFT JOIN w ON lower(rtrim(v.id, ' ')) = lower(rtrim(w.ref, ' '))
