-- Technique and platform records nested in experiments, one row per key.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT 'technique' AS entity, technique.pk AS pk, min(technique.slug) AS slug, count(*) AS n_experiments,
       count(DISTINCT technique) AS n_variants FROM e WHERE technique IS NOT NULL GROUP BY technique.pk
UNION ALL
SELECT 'platform', platform.pk, min(platform.slug), count(*), count(DISTINCT platform) FROM e
WHERE platform IS NOT NULL GROUP BY platform.pk
