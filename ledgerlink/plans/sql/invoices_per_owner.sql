-- Per owner: counts by state, name, first and last opening date.
WITH dir AS (SELECT guid, name FROM ledger_customers UNION SELECT guid, name FROM ledger_vendors), s AS (SELECT *, CASE WHEN post_txn IS NOT NULL AND post_lot IS NOT NULL AND post_acc IS NOT NULL THEN 'posted'
            WHEN post_txn IS NULL AND post_lot IS NULL AND post_acc IS NULL THEN 'open' ELSE 'partial' END AS state FROM invoices), c AS (
  SELECT owner_guid, count(*) AS invoices,
         count(*) FILTER (WHERE state = 'open') AS open_invoices,
         count(*) FILTER (WHERE state = 'posted') AS posted_invoices,
         count(*) FILTER (WHERE state = 'partial') AS partial_invoices,
         min(date_opened) AS first_opened, max(date_opened) AS last_opened
  FROM s GROUP BY owner_guid
), per AS (
  SELECT c.owner_guid, (SELECT min(name) FROM dir WHERE dir.guid = c.owner_guid) AS name,
         invoices, open_invoices, posted_invoices, partial_invoices, first_opened, last_opened
  FROM c
) SELECT * FROM per
