-- Accounts whose customer number matches no debtor contact.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
)
SELECT account_id, ref, 'error' AS message_type,
       'CRM account has invalid reference to billing contact: ' || account_name || ' (' || account_id || ') -> ' || ref AS message
FROM refs
WHERE NOT EXISTS (
  SELECT 1 FROM contacts c
  WHERE lower(rtrim(c.dtype, ' ')) = 'debitor'
    AND lower(rtrim(c.customernumber, ' ')) = lower(rtrim(refs.ref, ' ')))
