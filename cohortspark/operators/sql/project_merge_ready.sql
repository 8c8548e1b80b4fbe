-- Project merge readiness per (project, application).
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT DISTINCT p.project_pk, a.application_pk, a.pk, a.status
      FROM a JOIN applications ap ON ap.pk = a.application_pk AND ap.project_merge
      JOIN e ON list_contains(a.targets, e.pk), unnest(e.project_pks) p(project_pk))
SELECT project_pk, application_pk, count(*) AS n_members, count(*) FILTER (status = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (status IN ('STARTED','SUBMITTED','FINISHED')) AS n_pending,
       count(*) FILTER (status IN ('STARTED','SUBMITTED','FINISHED')) = 0
         AND count(*) FILTER (status = 'SUCCEEDED') >= 2 AS ready
FROM m GROUP BY ALL
