-- Ledger rows whose number no account references.
WITH refs AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
)
SELECT guid, id, name FROM ledger_customers t
WHERE NOT EXISTS (SELECT 1 FROM refs WHERE lower(rtrim(refs.ref, ' ')) = lower(rtrim(t.id, ' ')))
