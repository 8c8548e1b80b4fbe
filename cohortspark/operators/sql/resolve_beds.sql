-- Targets and baits BED of each technique in use, assembly chosen when unique.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
r AS (SELECT * FROM resources WHERE model = 'techniques'
      QUALIFY row_number() OVER (PARTITION BY owner, data_id ORDER BY registered DESC) = 1),
w AS (SELECT DISTINCT e.technique.slug AS technique_slug, b.bed_type FROM e, (VALUES ('targets'), ('baits')) b(bed_type)
      WHERE e.technique.slug IS NOT NULL),
c AS (SELECT w.technique_slug, w.bed_type, count(r.url) AS n, min(r.url) AS u FROM w LEFT JOIN r
      ON r.owner = w.technique_slug AND ends_with(r.data_id, '_' || w.bed_type || '_bedfile') GROUP BY ALL)
SELECT technique_slug, bed_type, CASE WHEN n = 1 THEN u END AS url,
       CASE WHEN n = 0 THEN 'missing' WHEN n > 1 THEN 'ambiguous' END AS error FROM c
