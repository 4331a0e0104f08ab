-- Edits with a newer edit of the same account that arrived strictly earlier.
WITH de AS (SELECT DISTINCT edit_id, account_id, modified_at, received_at FROM account_edits)
SELECT e.edit_id, e.account_id, e.received_at,
       CAST(floor((epoch_us(e.received_at) - epoch_us(e.modified_at)) / 1000000) AS BIGINT) AS delay_seconds,
       count(*) AS newer_arrived
FROM de e JOIN de n ON n.account_id = e.account_id AND n.edit_id > e.edit_id AND n.received_at < e.received_at
GROUP BY ALL
