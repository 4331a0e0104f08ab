-- Vendor number: the 7 characters after the first 'Lieferantennummer:' (any case), spaces trimmed.
SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'lieferantennummer:') + 18, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'lieferantennummer:') > 0
