-- Analyses with at least one target experiment in project 1.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT a.pk, a.application_pk, a.status FROM a
WHERE EXISTS (SELECT 1 FROM e WHERE list_contains(a.targets, e.pk) AND list_contains(e.project_pks, 1))
