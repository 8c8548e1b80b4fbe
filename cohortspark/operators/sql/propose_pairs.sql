-- Aligned tumours without variant calls, and the normals that fit them.
WITH x AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT x.pk, x.technique.pk AS tech, s.individual_pk AS ind, s.category AS cat,
             len(list_filter(coalesce(x.bam_files, []), lambda b: b.assembly = 'HGA1')) > 0 AS ok
      FROM x JOIN s ON s.pk = x.sample_pk JOIN i ON i.pk = s.individual_pk
      WHERE x.technique.category = 'DNA' AND i.species = 'HUMAN'),
t AS (SELECT * FROM e WHERE cat = 'TUMOR' AND ok
      AND NOT EXISTS (SELECT 1 FROM a WHERE application_pk = 6 AND list_contains(a.targets, e.pk)))
SELECT t.pk AS target_pk, min(n.pk) FILTER (n.ok AND n.tech = t.tech) AS reference_pk,
       count(n.pk) FILTER (n.ok AND n.tech = t.tech) AS n_usable,
       CASE WHEN count(n.pk) = 0 THEN 'no_normal'
            WHEN count(n.pk) FILTER (n.ok AND n.tech = t.tech) = 0 THEN 'no_usable' END AS reason
FROM t LEFT JOIN e n ON n.ind = t.ind AND n.cat = 'NORMAL' GROUP BY t.pk
