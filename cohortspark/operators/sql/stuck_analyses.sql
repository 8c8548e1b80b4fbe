-- Analyses whose latest logged status is SUBMITTED or STARTED for over a week.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ev AS (SELECT DISTINCT ON (seq) seq, ts, record_pk, json_extract_string(value, '$') AS status FROM record_events
       WHERE endpoint = 'analyses' AND field = 'status' AND json_type(value) = 'VARCHAR'
         AND json_extract_string(value, '$') <> ''),
l AS (SELECT record_pk, arg_max(status, seq) AS status, arg_max(ts, seq) AS since FROM ev GROUP BY record_pk)
SELECT l.record_pk AS analysis_pk, a.application_pk, l.status, l.since, a.ran_by FROM l JOIN a ON a.pk = l.record_pk
WHERE l.status IN ('SUBMITTED', 'STARTED') AND l.since < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
