-- Merges on order: mean read quality of groups whose inputs are nearly all complete.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
x AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
t AS (SELECT pk AS apk, application_pk, unnest(targets) AS e FROM a),
m AS (SELECT DISTINCT 'project' AS level, g AS group_pk, application_pk, apk FROM (SELECT apk, application_pk, unnest(project_pks) AS g FROM t JOIN x ON x.pk = t.e)
     WHERE g IS NOT NULL AND application_pk IN (SELECT pk FROM applications WHERE project_merge)
     UNION ALL
     SELECT DISTINCT 'individual' AS level, g AS group_pk, application_pk, apk FROM (SELECT apk, application_pk, individual_pk AS g FROM t JOIN x ON x.pk = t.e JOIN s ON s.pk = x.sample_pk)
     WHERE g IS NOT NULL AND application_pk IN (SELECT pk FROM applications WHERE individual_merge AND NOT coalesce(unique_per_individual, false))),
need AS (SELECT pk AS application_pk, unnest(results) AS r FROM applications),
bad AS (SELECT DISTINCT a.pk FROM a JOIN need USING (application_pk)
        WHERE r.level = 'analysis' AND NOT coalesce(r.optional, false)
          AND (json_valid(a.results) AND json_type(a.results) = 'OBJECT'
               AND json_extract_string(a.results, '$."' || r.result_key || '"') IS NOT NULL) IS NOT TRUE),
i AS (SELECT a.pk, a.pk NOT IN (SELECT pk FROM bad) AS complete,
             CASE WHEN json_valid(results) AND json_type(results, '$.q30_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(results, '$.q30_rate') AS DOUBLE) END AS q
      FROM a WHERE status = 'SUCCEEDED'),
g AS (SELECT level, group_pk, application_pk, count(i.pk) AS n_inputs, count(*) FILTER (i.complete) AS n_complete, avg(q) AS q
      FROM m LEFT JOIN i ON i.pk = m.apk GROUP BY ALL),
o AS (SELECT g.*, (SELECT arg_min(coalesce(a.status, ''), a.pk) FROM a WHERE a.application_pk = g.application_pk
                   AND CASE level WHEN 'project' THEN a.project_pk ELSE a.individual_pk END = group_pk) AS running FROM g),
v AS (SELECT *, CASE WHEN n_inputs < 2 THEN 'too_few' WHEN n_complete < 0.9 * n_inputs THEN 'refused'
                     WHEN running = 'STARTED' THEN 'skip_started' ELSE 'merged' END AS outcome FROM o)
SELECT level, group_pk, application_pk, n_inputs, n_complete, CASE WHEN outcome = 'merged' THEN q END AS mean_q30, outcome FROM v
