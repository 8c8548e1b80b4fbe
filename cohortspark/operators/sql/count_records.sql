-- Current analyses per application and status.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT application_pk, status, count(*) AS n FROM a GROUP BY ALL
