-- The shipping fields in the ledger layout; line 2 is NULL when postal code or city is.
SELECT id AS account_id, name,
       shipping_address_street AS addr1,
       shipping_address_postal_code || ' ' || shipping_address_city AS addr2,
       shipping_address_state AS addr3,
       shipping_address_country AS addr4
FROM crm_accounts
