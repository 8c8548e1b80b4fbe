-- Successes and failures per UTC day, late arrivals left out.
WITH ev AS (SELECT DISTINCT ON (seq) * FROM record_events WHERE endpoint = 'analyses' AND field = 'status')
SELECT date_trunc('day', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       json_extract_string(value, '$') AS status, count(*) AS n_events, count(DISTINCT record_pk) AS n_analyses
FROM ev WHERE json_extract_string(value, '$') IN ('SUCCEEDED', 'FAILED') AND ingested <= ts + INTERVAL 6 HOUR
GROUP BY ALL
