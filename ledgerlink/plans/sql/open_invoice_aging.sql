-- Open invoices by owner type and age bucket as of 2027-01-01 UTC.
WITH o AS (
  SELECT owner_type, date_opened,
         floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(date_opened)) / 86400000000) AS age
  FROM invoices WHERE post_txn IS NULL AND post_lot IS NULL AND post_acc IS NULL
)
SELECT owner_type,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE 'over_365' END AS bucket,
       count(*) AS invoices, min(date_opened) AS oldest_opened
FROM o GROUP BY ALL
