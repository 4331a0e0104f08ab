-- Accounts with a description that lacks the keyword.
SELECT id AS account_id, 'info' AS message_type,
       'CRM account has no reference to a ledger customer: ' || name || ' (' || id || ')' AS message
FROM crm_accounts
WHERE description IS NOT NULL AND strpos(lower(description), 'kundennummer:') = 0
