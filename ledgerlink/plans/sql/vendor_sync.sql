-- Whole new vendors table: linked rows take the winning account's name and billing address.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'lieferantennummer:') + 18, 7), ' ') AS ref, a.*
  FROM crm_accounts a WHERE strpos(lower(description), 'lieferantennummer:') > 0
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
