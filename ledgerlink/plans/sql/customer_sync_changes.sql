-- Linked customers whose ten written columns would change, with the count of changed columns.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref, a.*
  FROM crm_accounts a WHERE strpos(lower(description), 'kundennummer:') > 0
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ref, ' ')) ORDER BY account_id) AS rn FROM refs
  ) WHERE rn = 1
), n AS (
  SELECT c.guid, w.account_id,
    (c.addr_name IS DISTINCT FROM w.account_name)::INT
    + (c.addr_addr1 IS DISTINCT FROM w.billing_address_street)::INT
    + (c.addr_addr2 IS DISTINCT FROM w.billing_address_postal_code || ' ' || w.billing_address_city)::INT
    + (c.addr_addr3 IS DISTINCT FROM w.billing_address_state)::INT
    + (c.addr_addr4 IS DISTINCT FROM w.billing_address_country)::INT
    + (c.shipaddr_name IS DISTINCT FROM w.account_name)::INT
    + (c.shipaddr_addr1 IS DISTINCT FROM w.shipping_address_street)::INT
    + (c.shipaddr_addr2 IS DISTINCT FROM w.shipping_address_postal_code || ' ' || w.shipping_address_city)::INT
    + (c.shipaddr_addr3 IS DISTINCT FROM w.shipping_address_state)::INT
    + (c.shipaddr_addr4 IS DISTINCT FROM w.shipping_address_country)::INT AS changed_fields
  FROM ledger_customers c JOIN w ON lower(rtrim(c.id, ' ')) = lower(rtrim(w.ref, ' '))
)
SELECT guid, account_id, changed_fields FROM n WHERE changed_fields > 0
