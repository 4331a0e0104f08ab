-- Distinct (guid, name) pairs of customers and vendors.
WITH dir AS (SELECT guid, name FROM ledger_customers UNION SELECT guid, name FROM ledger_vendors) SELECT guid, name FROM dir
