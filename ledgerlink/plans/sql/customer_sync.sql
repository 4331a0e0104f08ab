-- Whole new customers table: linked rows take the winning account's name and addresses.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref, a.*
  FROM crm_accounts a WHERE strpos(lower(description), 'kundennummer:') > 0
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn FROM refs
  ) WHERE rn = 1
)
SELECT c.guid, c.name, c.id, c.notes, c.active, c.currency,
  CASE WHEN w.account_id IS NULL THEN c.addr_name ELSE w.account_name END AS addr_name,
  CASE WHEN w.account_id IS NULL THEN c.addr_addr1 ELSE w.billing_address_street END AS addr_addr1,
  CASE WHEN w.account_id IS NULL THEN c.addr_addr2 ELSE w.billing_address_postal_code || ' ' || w.billing_address_city END AS addr_addr2,
  CASE WHEN w.account_id IS NULL THEN c.addr_addr3 ELSE w.billing_address_state END AS addr_addr3,
  CASE WHEN w.account_id IS NULL THEN c.addr_addr4 ELSE w.billing_address_country END AS addr_addr4,
  c.addr_phone, c.addr_email,
  CASE WHEN w.account_id IS NULL THEN c.shipaddr_name ELSE w.account_name END AS shipaddr_name,
  CASE WHEN w.account_id IS NULL THEN c.shipaddr_addr1 ELSE w.shipping_address_street END AS shipaddr_addr1,
  CASE WHEN w.account_id IS NULL THEN c.shipaddr_addr2 ELSE w.shipping_address_postal_code || ' ' || w.shipping_address_city END AS shipaddr_addr2,
  CASE WHEN w.account_id IS NULL THEN c.shipaddr_addr3 ELSE w.shipping_address_state END AS shipaddr_addr3,
  CASE WHEN w.account_id IS NULL THEN c.shipaddr_addr4 ELSE w.shipping_address_country END AS shipaddr_addr4
FROM ledger_customers c LEFT JOIN w ON lower(rtrim(c.id, ' ')) = lower(rtrim(w.ref, ' '))
