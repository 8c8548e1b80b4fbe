-- Distinct analysts of the projects of each analysis's targets.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT DISTINCT a.pk AS analysis_pk, trim(p.analyst) AS analyst
FROM a JOIN e ON list_contains(a.targets, e.pk) JOIN projects p ON list_contains(e.project_pks, p.pk)
WHERE p.analyst IS NOT NULL AND trim(p.analyst) <> ''
