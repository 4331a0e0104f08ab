-- Posted, open or partial from the three posting fields.
SELECT guid, id, owner_type,
       CASE WHEN post_txn IS NOT NULL AND post_lot IS NOT NULL AND post_acc IS NOT NULL THEN 'posted'
            WHEN post_txn IS NULL AND post_lot IS NULL AND post_acc IS NULL THEN 'open' ELSE 'partial' END AS state
FROM invoices
