-- Each analysis's latest status by the end of each month, counted per project.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ev AS (SELECT DISTINCT seq, record_pk, json_extract_string(value, '$') AS status, date_trunc('month', ts)::DATE AS month
       FROM record_events WHERE endpoint = 'analyses' AND field = 'status' AND json_valid(value) AND json_type(value) = 'VARCHAR'
       AND json_extract_string(value, '$') <> '' AND record_pk IN (SELECT pk FROM a)),
own AS (SELECT DISTINCT t.pk AS record_pk, p.project_pk FROM (SELECT pk, unnest(targets) AS x FROM a) t
        JOIN (SELECT pk AS x, unnest(project_pks) AS project_pk FROM e) p USING (x)),
pe AS (SELECT project_pk, ev.* FROM ev JOIN own USING (record_pk)),
months AS (SELECT project_pk, unnest(generate_series(min(month), (SELECT max(month) FROM ev), INTERVAL 1 MONTH))::DATE AS month
           FROM pe GROUP BY project_pk),
st AS (SELECT m.project_pk, m.month, pe.record_pk, arg_max(pe.status, pe.seq) AS status
       FROM months m JOIN pe ON pe.project_pk = m.project_pk AND pe.month <= m.month GROUP BY ALL)
SELECT project_pk, month, count(*) FILTER (status = 'SUCCEEDED') AS n_succeeded, count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'REJECTED') AS n_rejected,
       count(*) FILTER (status NOT IN ('SUCCEEDED', 'FAILED', 'REJECTED')) AS n_open
FROM st GROUP BY project_pk, month
