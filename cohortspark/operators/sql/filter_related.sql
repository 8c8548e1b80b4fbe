-- Experiments whose current sample is a normal.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT e.pk, e.system_id, e.sample_pk FROM e WHERE e.sample_pk IN (SELECT pk FROM s WHERE category = 'NORMAL')
