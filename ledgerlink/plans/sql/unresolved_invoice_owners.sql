-- Owners in neither customers nor vendors.
WITH dir AS (SELECT guid, name FROM ledger_customers UNION SELECT guid, name FROM ledger_vendors)
SELECT owner_type, owner_guid, count(*) AS invoices FROM invoices
WHERE owner_guid NOT IN (SELECT guid FROM dir WHERE guid IS NOT NULL)
GROUP BY owner_type, owner_guid
