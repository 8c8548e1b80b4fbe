-- Ready merge groups and what happens to their merge analysis.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
pm AS (SELECT DISTINCT 'project' AS level, p.g AS group_pk, a.application_pk, a.pk, a.status
       FROM a JOIN applications ap ON ap.pk = a.application_pk AND ap.project_merge
       JOIN e ON list_contains(a.targets, e.pk), unnest(e.project_pks) p(g)),
im AS (SELECT DISTINCT 'individual' AS level, s.individual_pk AS group_pk, a.application_pk, a.pk, a.status
       FROM a JOIN applications ap ON ap.pk = a.application_pk AND ap.individual_merge
       JOIN e ON list_contains(a.targets, e.pk) JOIN s ON s.pk = e.sample_pk WHERE s.individual_pk IS NOT NULL),
m AS (SELECT * FROM pm UNION ALL SELECT * FROM im),
r AS (SELECT level, group_pk, application_pk, count(*) FILTER (status = 'SUCCEEDED') AS n_inputs
      FROM m GROUP BY ALL
      HAVING count(*) FILTER (status = 'SUCCEEDED') >= 2 AND count(*) FILTER (
        status IN ('STARTED', 'SUBMITTED') OR (level = 'project' AND status = 'FINISHED')) = 0),
x AS (SELECT r.*, (SELECT min(pk) FROM a WHERE a.application_pk = r.application_pk AND
                   CASE WHEN r.level = 'project' THEN a.project_pk ELSE a.individual_pk END = r.group_pk) AS mpk FROM r)
SELECT x.level, x.group_pk, x.application_pk, x.n_inputs, x.mpk AS merge_analysis_pk,
       CASE WHEN x.mpk IS NULL THEN 'create' WHEN a.status = 'STARTED' THEN 'skip_started' ELSE 'rerun' END AS action
FROM x LEFT JOIN a ON a.pk = x.mpk
