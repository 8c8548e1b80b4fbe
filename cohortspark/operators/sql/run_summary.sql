-- Dry-run counts per application.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
c AS (SELECT a.application_pk,
        CASE WHEN a.status = 'SUCCEEDED' AND NOT p.protect_results THEN 'run'
             WHEN a.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') THEN 'skip'
             ELSE 'run' END AS o
      FROM a LEFT JOIN applications p ON p.pk = a.application_pk WHERE len(coalesce(a.targets, [])) > 0)
SELECT application_pk, count(*) FILTER (o = 'run') AS n_run, count(*) FILTER (o = 'skip') AS n_skipped,
       0::BIGINT AS n_invalid, count(*) AS n_total FROM c GROUP BY application_pk
