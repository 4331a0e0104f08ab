-- Accounts whose number matches no ledger row, case and trailing spaces ignored.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
)
SELECT account_id, ref, 'error' AS message_type,
       'CRM account has invalid reference to ledger customer: ' || account_name || ' (' || account_id || ') -> ' || ref AS message
FROM refs
WHERE NOT EXISTS (SELECT 1 FROM ledger_customers t WHERE lower(rtrim(t.id, ' ')) = lower(rtrim(refs.ref, ' ')))
