-- Customer numbers carried by two or more ledger customers.
SELECT min(id) AS id, count(*) AS customers, list(guid ORDER BY guid) AS guids
FROM ledger_customers GROUP BY lower(rtrim(id, ' ')) HAVING count(*) > 1
