-- The billing fields in the ledger layout; line 2 is NULL when postal code or city is.
SELECT id AS account_id, name,
       billing_address_street AS addr1,
       billing_address_postal_code || ' ' || billing_address_city AS addr2,
       billing_address_state AS addr3,
       billing_address_country AS addr4
FROM crm_accounts
