-- New invoices: accepted posting keys overwrite the three posting fields.
WITH dp AS (SELECT DISTINCT * FROM postings),
k AS (SELECT id, owner_type, count(DISTINCT (post_txn, post_lot, post_acc)) AS variants FROM dp GROUP BY id, owner_type),
ok AS (SELECT DISTINCT dp.id, dp.owner_type, dp.post_txn, dp.post_lot, dp.post_acc FROM dp JOIN k USING (id, owner_type) WHERE k.variants = 1)
SELECT i.guid, i.id, i.date_opened, i.date_posted, i.notes, i.active, i.currency, i.owner_type, i.owner_guid,
       i.billing_id,
       CASE WHEN ok.id IS NULL THEN i.post_txn ELSE ok.post_txn END AS post_txn,
       CASE WHEN ok.id IS NULL THEN i.post_lot ELSE ok.post_lot END AS post_lot,
       CASE WHEN ok.id IS NULL THEN i.post_acc ELSE ok.post_acc END AS post_acc,
       i.billto_type, i.billto_guid, i.charge_amt_num, i.charge_amt_denom
FROM invoices i LEFT JOIN ok ON ok.id = i.id AND ok.owner_type = i.owner_type
