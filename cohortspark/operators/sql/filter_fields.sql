-- Analyses matching equality, membership, greater-than, null and negated tests.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT pk, application_pk, status, ran_by FROM a
WHERE status IN ('SUCCEEDED', 'FINISHED') AND application_pk > 4 AND project_pk IS NULL AND individual_pk IS NULL
  AND (ran_by IS NULL OR ran_by NOT IN ('svc_runner', 'svc_import'))
