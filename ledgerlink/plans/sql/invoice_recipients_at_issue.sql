-- The version of a linked account that was valid when each customer invoice was opened.
WITH states AS (
  SELECT id AS account_id, -1 AS place, false AS deletes, modified_at,
         name, type, description, billing_address_street, billing_address_postal_code, billing_address_city, billing_address_state, billing_address_country, shipping_address_street, shipping_address_postal_code, shipping_address_city, shipping_address_state, shipping_address_country
  FROM crm_accounts
  UNION ALL
  SELECT DISTINCT account_id, edit_id, action = 'delete', modified_at,
         name, type, description, billing_address_street, billing_address_postal_code, billing_address_city, billing_address_state, billing_address_country, shipping_address_street, shipping_address_postal_code, shipping_address_city, shipping_address_state, shipping_address_country
  FROM account_edits
), content AS (
  SELECT *, CASE WHEN NOT deletes THEN row(name, type, description, billing_address_street, billing_address_postal_code, billing_address_city, billing_address_state, billing_address_country, shipping_address_street, shipping_address_postal_code, shipping_address_city, shipping_address_state, shipping_address_country) END AS c FROM states
), compared AS (
  SELECT *, lag(c) OVER (PARTITION BY account_id ORDER BY place) AS before FROM content
), changed AS (
  SELECT *, lead(modified_at) OVER (PARTITION BY account_id ORDER BY place) AS valid_to
  FROM compared
  WHERE (c IS NULL) <> (before IS NULL) OR (c IS NOT NULL AND c IS DISTINCT FROM before)
), versions AS (
  SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY place) AS INT) AS version, modified_at AS valid_from, valid_to, name,
         billing_address_street AS address1, billing_address_postal_code || ' ' || billing_address_city AS address2,
         billing_address_state AS address3, billing_address_country AS address4,
         CASE WHEN strpos(lower(description), 'kundennummer:') > 0
              THEN lower(trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ')) END AS key
  FROM changed WHERE c IS NOT NULL
)
SELECT i.guid, i.id, i.date_opened, v.account_id, v.version, v.name AS recipient, v.address1, v.address2, v.address3, v.address4
FROM invoices i LEFT JOIN ledger_customers c ON c.guid = i.owner_guid
LEFT JOIN versions v ON v.key = lower(rtrim(c.id, ' ')) AND v.valid_from <= i.date_opened AND (v.valid_to > i.date_opened OR v.valid_to IS NULL)
WHERE i.owner_type = 2
QUALIFY row_number() OVER (PARTITION BY i.guid ORDER BY v.account_id, v.version DESC) = 1
