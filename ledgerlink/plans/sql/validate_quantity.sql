-- NULL means 1; otherwise ASCII digits only, fitting a BIGINT.
SELECT request_id,
       CASE WHEN quantity IS NULL THEN 1
            WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
       (quantity IS NULL OR (regexp_full_match(quantity, '[0-9]+') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL)) AS valid
FROM article_requests
