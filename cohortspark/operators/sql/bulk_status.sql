-- Staged analyses moved to SUBMITTED by analyst01.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT pk, status AS old_status, 'SUBMITTED' AS status, ran_by AS old_ran_by, 'analyst01' AS ran_by
FROM a WHERE status = 'STAGED'
