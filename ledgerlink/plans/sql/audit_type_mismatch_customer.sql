-- Tagged accounts whose type, ignoring case and trailing spaces, is not the expected one.
SELECT id AS account_id, 'warning' AS message_type,
       'Reference and account type of CRM account do not match: ' || name || ' (' || id || ')' AS message
FROM crm_accounts
WHERE strpos(lower(description), 'kundennummer:') > 0 AND lower(rtrim(type, ' ')) <> 'customer'
