-- Every invoice with owner name and the names of its posting accounts.
WITH dir AS (SELECT guid, name FROM ledger_customers UNION SELECT guid, name FROM ledger_vendors)
SELECT i.guid, i.id, b.name, i.owner_type, i.billto_type, i.billto_guid, c.name AS txn, d.name AS lot, e.name AS acc
FROM invoices i
LEFT JOIN dir b ON i.owner_guid = b.guid
LEFT JOIN ledger_accounts c ON i.post_txn = c.guid
LEFT JOIN ledger_accounts d ON i.post_lot = d.guid
LEFT JOIN ledger_accounts e ON i.post_acc = e.guid
