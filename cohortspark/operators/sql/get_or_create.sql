-- Create requests resolved by natural key.
WITH i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
k AS (SELECT pk, concat_ws('|', center, upper(species), upper(trim(identifier))) AS natural_key FROM i)
SELECT pk, natural_key, min(pk) OVER (PARTITION BY natural_key) AS resolved_pk,
       pk = min(pk) OVER (PARTITION BY natural_key) AS created FROM k
