-- The twenty most frequent term forms, ties by form.
WITH f AS (
  SELECT trim(regexp_replace(lower(coalesce(search_term, '')), ' +', ' ', 'g'), ' ') AS term FROM article_requests
), c AS (SELECT term, count(*) AS requests FROM f GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS place, term, requests
FROM c ORDER BY requests DESC, term LIMIT 20
