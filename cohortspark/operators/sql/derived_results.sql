-- Variant calls built on each alignment, and their directories.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT x.pk AS alignment_pk, y.pk AS analysis_pk, CASE WHEN y.status = 'SUCCEEDED' THEN y.storage_url END AS storage_url,
       CASE WHEN y.status IS DISTINCT FROM 'SUCCEEDED' THEN 'bad_status' END AS error
FROM a x JOIN a y ON list_contains(y.upstream, x.pk) AND list_contains(y.targets, x.targets[1])
WHERE x.application_pk IN (SELECT pk FROM applications WHERE name = 'ALIGN_DNA')
  AND y.application_pk IN (SELECT pk FROM applications WHERE name = 'CALL_SNV')
