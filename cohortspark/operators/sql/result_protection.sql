-- Which analyses' outputs are immutable.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT a.pk, coalesce(a.status = 'SUCCEEDED' AND a.project_pk IS NULL AND a.individual_pk IS NULL
                      AND p.protect_results, false) AS protected
FROM a LEFT JOIN applications p ON p.pk = a.application_pk
