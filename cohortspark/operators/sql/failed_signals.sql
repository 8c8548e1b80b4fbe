-- Dead letters: keys whose latest attempt failed.
WITH h AS (SELECT DISTINCT ON (seq) * FROM hook_attempts WHERE outcome <> 'queued'),
k AS (SELECT target_endpoint, target_id, handler, max(seq) FILTER (outcome = 'ok') AS last_ok,
             arg_max(outcome, seq) AS lo, arg_max(error, seq) AS le, arg_max(ts, seq) AS lt
      FROM h GROUP BY ALL)
SELECT k.target_endpoint, k.target_id, k.handler, k.le AS error, k.lt AS ts,
       (SELECT count(*) FROM h WHERE h.target_endpoint = k.target_endpoint AND h.target_id = k.target_id
          AND h.handler = k.handler AND h.outcome = 'failed' AND (k.last_ok IS NULL OR h.seq > k.last_ok)) AS n_failed
FROM k WHERE k.lo = 'failed'
