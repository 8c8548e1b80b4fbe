-- Runnable analyses in arrays of 10,000 by application and target methods, with a limit from earlier runs.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT t.pk, t.application_pk, coalesce(string_agg(DISTINCT e.technique.method, '|' ORDER BY e.technique.method), '') AS methods
      FROM (SELECT pk, application_pk, unnest(targets) AS x FROM a) t LEFT JOIN e ON e.pk = t.x GROUP BY ALL),
ev AS (SELECT DISTINCT seq, ts, record_pk, json_extract_string(value, '$') AS status
       FROM record_events WHERE endpoint = 'analyses' AND field = 'status'),
en AS (SELECT record_pk, max(seq) AS eseq, arg_max(ts, seq) AS ets, arg_max(status, seq) AS est
       FROM ev WHERE status IN ('SUCCEEDED', 'FAILED') GROUP BY record_pk),
dur AS (SELECT en.record_pk AS pk, floor((epoch_us(any_value(en.ets)) - epoch_us(arg_max(ev.ts, ev.seq))) / 1000000)::BIGINT AS seconds
        FROM en JOIN ev ON ev.record_pk = en.record_pk AND ev.status = 'STARTED' AND ev.seq < en.eseq
        WHERE en.est = 'SUCCEEDED' GROUP BY en.record_pk),
lim AS (SELECT application_pk, methods, list_sort(list(seconds))[((95 * count(*) + 99) // 100)::BIGINT] AS limit_seconds
        FROM dur JOIN m USING (pk) GROUP BY ALL),
job AS (SELECT m.*, row_number() OVER (PARTITION BY m.application_pk, m.methods ORDER BY m.pk) - 1 AS n
        FROM m JOIN a USING (pk) LEFT JOIN applications p ON p.pk = m.application_pk
        WHERE a.status IS NULL OR a.status NOT IN ('FAILED', 'FINISHED', 'STARTED', 'SUBMITTED', 'SUCCEEDED', 'REJECTED')
           OR (a.status = 'SUCCEEDED' AND NOT p.protect_results))
SELECT pk AS analysis_pk, application_pk, methods, n // 10000 + 1 AS array_no, n % 10000 + 1 AS task_no, limit_seconds
FROM job LEFT JOIN lim USING (application_pk, methods)
