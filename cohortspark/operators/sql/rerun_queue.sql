-- Queued web resume and force requests as work decisions.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
q AS (SELECT target_id AS analysis_pk,
             CASE handler WHEN 'web.resume_analysis' THEN 'restart' ELSE 'force' END AS flag, arg_max("user", seq) AS u
      FROM (SELECT DISTINCT ON (seq) * FROM hook_attempts) h
      WHERE outcome = 'queued' AND handler IN ('web.resume_analysis', 'web.force_analysis') GROUP BY ALL)
SELECT q.analysis_pk, q.flag, q.u AS "user",
  CASE WHEN a.pk IS NULL THEN 'gone'
       WHEN p.protect_results = false AND a.status = 'SUCCEEDED' THEN 'restage'
       WHEN q.flag = 'force' AND coalesce(a.status, '') NOT IN ('SUCCEEDED', 'FINISHED', 'REJECTED') THEN 'wipe_and_run'
       WHEN NOT (q.flag = 'restart' AND a.status = 'FAILED')
            AND a.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') THEN 'skip'
       WHEN q.flag = 'restart' AND a.ran_by IS DISTINCT FROM q.u THEN 'invalid'
       ELSE 'run' END AS outcome
FROM q LEFT JOIN a ON a.pk = q.analysis_pk LEFT JOIN applications p ON p.pk = a.application_pk
