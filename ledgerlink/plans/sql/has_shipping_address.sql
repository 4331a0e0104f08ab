-- True when shipping street, postal code, city or country is non-blank (state ignored).
SELECT id AS account_id,
       coalesce(rtrim(shipping_address_street, ' ') <> ''
             OR rtrim(shipping_address_postal_code, ' ') <> ''
             OR rtrim(shipping_address_city, ' ') <> ''
             OR rtrim(shipping_address_country, ' ') <> '', false) AS has_shipping
FROM crm_accounts
