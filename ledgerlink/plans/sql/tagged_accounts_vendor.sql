-- Whole account rows whose description contains the vendor keyword in any case.
SELECT * FROM crm_accounts WHERE strpos(lower(description), 'lieferantennummer:') > 0
