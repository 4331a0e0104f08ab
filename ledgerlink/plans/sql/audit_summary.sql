-- Finding counts for the customer, vendor and contact audits.
WITH rc AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0
), rv AS (
  SELECT id AS account_id, name AS account_name,
         trim(substr(description, strpos(lower(description), 'lieferantennummer:') + 18, 7), ' ') AS ref
  FROM crm_accounts WHERE strpos(lower(description), 'lieferantennummer:') > 0
), kinds AS (
  SELECT * FROM (VALUES ('customer'), ('vendor'), ('contact')) p(profile)
  CROSS JOIN (VALUES ('type_mismatch'), ('duplicate'), ('missing_reference'), ('dangling')) f(finding)
), facts AS (
  SELECT p.profile, 'type_mismatch' AS finding, count(*) AS findings, count(DISTINCT a.id) AS involved
  FROM (VALUES ('customer', 'kundennummer:', 'customer'), ('vendor', 'lieferantennummer:', 'partner'),
               ('contact', 'kundennummer:', 'customer')) p(profile, kw, t)
  JOIN crm_accounts a ON strpos(lower(a.description), p.kw) > 0 AND lower(rtrim(a.type, ' ')) <> p.t
  GROUP BY 1
  UNION ALL
  SELECT p.profile, 'missing_reference', count(*), count(DISTINCT a.id)
  FROM (VALUES ('customer', 'kundennummer:'), ('vendor', 'lieferantennummer:'), ('contact', 'kundennummer:')) p(profile, kw)
  JOIN crm_accounts a ON a.description IS NOT NULL AND strpos(lower(a.description), p.kw) = 0
  GROUP BY 1
  UNION ALL
  SELECT profile, 'duplicate', count(*), sum(n) FROM (
    SELECT 'customer' AS profile, count(*) AS n FROM rc GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
    UNION ALL
    SELECT 'contact', count(*) FROM rc GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
    UNION ALL
    SELECT 'vendor', count(*) FROM rv GROUP BY lower(rtrim(ref, ' ')) HAVING count(*) > 1
  ) GROUP BY 1
  UNION ALL
  SELECT 'customer', 'dangling', count(*), count(DISTINCT account_id) FROM rc
  WHERE NOT EXISTS (SELECT 1 FROM ledger_customers t WHERE lower(rtrim(t.id, ' ')) = lower(rtrim(rc.ref, ' ')))
  UNION ALL
  SELECT 'vendor', 'dangling', count(*), count(DISTINCT account_id) FROM rv
  WHERE NOT EXISTS (SELECT 1 FROM ledger_vendors t WHERE lower(rtrim(t.id, ' ')) = lower(rtrim(rv.ref, ' ')))
  UNION ALL
  SELECT 'contact', 'dangling', count(*), count(DISTINCT account_id) FROM rc
  WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE lower(rtrim(c.dtype, ' ')) = 'debitor'
                      AND lower(rtrim(c.customernumber, ' ')) = lower(rtrim(rc.ref, ' ')))
)
SELECT k.profile, k.finding, coalesce(f.findings, 0) AS findings, coalesce(f.involved, 0) AS accounts_involved
FROM kinds k LEFT JOIN facts f ON f.profile = k.profile AND f.finding = k.finding
