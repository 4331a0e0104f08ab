-- Whole account rows whose description contains the customer keyword in any case.
SELECT * FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
