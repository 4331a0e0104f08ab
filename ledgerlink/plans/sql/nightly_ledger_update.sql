-- Every value that two nightly runs change: each ledger row's values before, after the first and after the second run.
WITH last_edit AS (
  SELECT * FROM account_edits QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY edit_id DESC) = 1
), accounts AS (
  SELECT 1 AS run, id, a.* EXCLUDE (id, deleted, created_at, modified_at) FROM crm_accounts a
  UNION ALL BY NAME
  SELECT 2 AS run, id, a.* EXCLUDE (id, deleted, created_at, modified_at) FROM crm_accounts a
  WHERE NOT EXISTS (FROM last_edit e WHERE e.account_id = a.id)
  UNION ALL BY NAME
  SELECT 2 AS run, account_id AS id, e.* EXCLUDE (edit_id, account_id, action, modified_at, received_at) FROM last_edit e WHERE action <> 'delete'
), refs AS (
  SELECT *, trim(substr(description, strpos(lower(description), keyword) + length(keyword), 7), ' ') AS ref
  FROM accounts, (VALUES ('ledger_customers', 'kundennummer:'), ('ledger_vendors', 'lieferantennummer:')) k(table_name, keyword)
  WHERE strpos(lower(description), keyword) > 0
), winners AS (
  SELECT run, table_name, lower(replace(strip_accents(rtrim(ref, ' ')), 'ß', 's')) AS key,
    [name, billing_address_street, billing_address_postal_code || ' ' || billing_address_city, billing_address_state, billing_address_country,
     name, shipping_address_street, shipping_address_postal_code || ' ' || shipping_address_city, shipping_address_state, shipping_address_country] AS vals
  FROM refs QUALIFY row_number() OVER (PARTITION BY run, table_name, key ORDER BY id) = 1
), ledger AS (
  SELECT 'ledger_customers' AS table_name, guid, id,
    ['addr_name', 'addr_addr1', 'addr_addr2', 'addr_addr3', 'addr_addr4', 'shipaddr_name', 'shipaddr_addr1', 'shipaddr_addr2', 'shipaddr_addr3', 'shipaddr_addr4'] AS cols,
    [addr_name, addr_addr1, addr_addr2, addr_addr3, addr_addr4, shipaddr_name, shipaddr_addr1, shipaddr_addr2, shipaddr_addr3, shipaddr_addr4] AS vals
  FROM ledger_customers
  UNION ALL
  SELECT 'ledger_vendors', guid, id, ['addr_name', 'addr_addr1', 'addr_addr2', 'addr_addr3', 'addr_addr4'], [addr_name, addr_addr1, addr_addr2, addr_addr3, addr_addr4]
  FROM ledger_vendors
), states AS (
  SELECT l.table_name, guid, cols, l.vals AS v0, coalesce(w1.vals, l.vals) AS v1, coalesce(w2.vals, w1.vals, l.vals) AS v2
  FROM (SELECT *, lower(replace(strip_accents(rtrim(id, ' ')), 'ß', 's')) AS key FROM ledger) l
  LEFT JOIN winners w1 ON w1.run = 1 AND w1.table_name = l.table_name AND w1.key = l.key
  LEFT JOIN winners w2 ON w2.run = 2 AND w2.table_name = l.table_name AND w2.key = l.key
), cells AS (SELECT table_name, guid, unnest(range(1, len(cols) + 1)) AS i, cols, v0, v1, v2 FROM states)
SELECT 1::INT AS run, table_name, guid, cols[i] AS column_name, v0[i] AS old_value, v1[i] AS new_value FROM cells WHERE v0[i] IS DISTINCT FROM v1[i]
UNION ALL
SELECT 2::INT, table_name, guid, cols[i], v1[i], v2[i] FROM cells WHERE v1[i] IS DISTINCT FROM v2[i]
