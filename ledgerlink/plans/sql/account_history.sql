-- Every version of each account with its period.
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
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY place) AS INT) AS version,
       modified_at AS valid_from, valid_to,
       name, type, description, billing_address_street, billing_address_postal_code, billing_address_city, billing_address_state, billing_address_country, shipping_address_street, shipping_address_postal_code, shipping_address_city, shipping_address_state, shipping_address_country
FROM changed WHERE c IS NOT NULL
