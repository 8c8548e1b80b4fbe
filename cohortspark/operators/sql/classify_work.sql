-- What a committed restart run by analyst01 does with each analysis.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT a.pk AS analysis_pk,
  CASE WHEN NOT p.protect_results AND a.status = 'SUCCEEDED' THEN 'restage'
       WHEN a.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') AND a.status <> 'FAILED' THEN 'skip'
       WHEN a.ran_by IS DISTINCT FROM 'analyst01' THEN 'invalid' ELSE 'run' END AS outcome,
  CASE WHEN NOT p.protect_results AND a.status = 'SUCCEEDED' THEN NULL
       WHEN a.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') AND a.status <> 'FAILED' THEN a.status
       WHEN a.ran_by IS DISTINCT FROM 'analyst01' THEN 'other_user' END AS reason
FROM a LEFT JOIN applications p ON p.pk = a.application_pk
WHERE len(coalesce(a.targets, [])) > 0
