-- Individual merge readiness per (individual, application).
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT DISTINCT s.individual_pk, a.application_pk, a.pk, a.status
      FROM a JOIN applications ap ON ap.pk = a.application_pk AND ap.individual_merge
      JOIN e ON list_contains(a.targets, e.pk) JOIN s ON s.pk = e.sample_pk WHERE s.individual_pk IS NOT NULL)
SELECT individual_pk, application_pk, count(*) AS n_members, count(*) FILTER (status = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (status IN ('STARTED','SUBMITTED')) AS n_pending,
       count(*) FILTER (status IN ('STARTED','SUBMITTED')) = 0
         AND count(*) FILTER (status = 'SUCCEEDED') >= 2 AS ready
FROM m GROUP BY ALL
