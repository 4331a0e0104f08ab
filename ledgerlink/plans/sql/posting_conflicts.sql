-- Posting keys given with several distinct value triples, one row per triple.
WITH d AS (SELECT DISTINCT * FROM postings),
t AS (
  SELECT id, owner_type, post_txn, post_lot, post_acc, count(*) AS requests,
         min(posting_id) AS first_posting_id, min(requested_at) AS first_requested_at,
         max(requested_at) AS last_requested_at
  FROM d GROUP BY id, owner_type, post_txn, post_lot, post_acc
), k AS (
  SELECT id, owner_type, count(*) AS value_triples FROM t GROUP BY id, owner_type HAVING count(*) > 1
)
SELECT t.*, k.value_triples
FROM t JOIN k ON t.id IS NOT DISTINCT FROM k.id AND t.owner_type IS NOT DISTINCT FROM k.owner_type
