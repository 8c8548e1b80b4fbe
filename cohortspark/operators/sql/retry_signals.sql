-- Dead letters replayed or dropped when their record is gone.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
h AS (SELECT DISTINCT ON (seq) * FROM hook_attempts WHERE outcome <> 'queued'),
k AS (SELECT target_endpoint, target_id, handler, arg_max(outcome, seq) AS lo FROM h GROUP BY ALL)
SELECT target_endpoint, target_id, handler,
       CASE WHEN (target_endpoint = 'analyses' AND target_id IN (SELECT pk FROM a))
              OR (target_endpoint = 'experiments' AND target_id IN (SELECT pk FROM e)) THEN 'retry' ELSE 'gone' END AS action
FROM k WHERE lo = 'failed'
