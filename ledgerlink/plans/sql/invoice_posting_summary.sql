-- Invoices and charged total per owner type and state.
SELECT owner_type, CASE WHEN post_txn IS NOT NULL AND post_lot IS NOT NULL AND post_acc IS NOT NULL THEN 'posted'
            WHEN post_txn IS NULL AND post_lot IS NULL AND post_acc IS NULL THEN 'open' ELSE 'partial' END AS state, count(*) AS invoices,
       sum(CASE WHEN charge_amt_denom = 0 THEN 0 ELSE charge_amt_num::DOUBLE / charge_amt_denom END) AS charge_total
FROM invoices GROUP BY ALL
