-- Distinct postings not applied: conflicting keys first, then unknown invoices.
WITH dp AS (SELECT DISTINCT * FROM postings),
k AS (SELECT id, owner_type, count(DISTINCT (post_txn, post_lot, post_acc)) AS variants FROM dp GROUP BY id, owner_type)
SELECT dp.posting_id, dp.id, dp.owner_type, dp.post_txn, dp.post_lot, dp.post_acc,
       CASE WHEN k.variants > 1 THEN 'conflicting_key' ELSE 'no_invoice' END AS reason
FROM dp JOIN k USING (id, owner_type)
WHERE k.variants > 1
   OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = dp.id AND i.owner_type = dp.owner_type)
