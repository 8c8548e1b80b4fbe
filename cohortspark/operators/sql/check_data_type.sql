-- Requests whose members' raw data are of several types, or not FASTQ where required.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
req AS (SELECT a.pk, a.application_pk, list_distinct(a.targets) AS t, list_distinct(coalesce(a."references", [])) AS r, p.rules,
               p.methods, p.assembly FROM a JOIN applications p ON p.pk = a.application_pk WHERE len(coalesce(a.targets, [])) > 0),
mem AS (SELECT req.pk, 'target' AS role, x AS epk FROM req, unnest(req.t) u(x) UNION ALL
        SELECT req.pk, 'reference', x FROM req, unnest(req.r) u(x)),
mf AS (SELECT mem.*, e.pk IS NOT NULL AS found, e.technique AS tech, e.platform AS plat, e.raw_data, e.bam_files,
              s.pk IS NOT NULL AS s_found, s.category, s.custom_fields AS scf, s.individual_pk, i.pk IS NOT NULL AS i_found, i.species
       FROM mem LEFT JOIN e ON e.pk = mem.epk LEFT JOIN s ON s.pk = e.sample_pk LEFT JOIN i ON i.pk = s.individual_pk),
ty AS (SELECT mf.pk, list_sort(list_distinct(flatten(list(list_transform(coalesce(raw_data, []),
          lambda x: CASE WHEN starts_with(x.file_type, 'FASTQ_') THEN 'FASTQ' ELSE x.file_type END))))) AS types,
          count(*) FILTER (NOT found OR len(coalesce(raw_data, [])) = 0) AS nbad
       FROM mf GROUP BY mf.pk),
j AS (SELECT req.pk, req.rules, coalesce(ty.types, []) AS types, coalesce(ty.nbad, 0) AS nbad FROM req LEFT JOIN ty ON ty.pk = req.pk),
k AS (SELECT *, nbad > 0 OR len(list_filter(types, lambda x: x IS NOT NULL)) <> 1 AS single_fail FROM j)
SELECT pk AS analysis_pk, 'single_data_type' AS rule, array_to_string(types, ',') AS types FROM k
WHERE list_contains(rules, 'single_data_type') AND single_fail
UNION ALL
SELECT pk, 'fastq_only', array_to_string(types, ',') FROM k
WHERE list_contains(rules, 'fastq_only') AND (single_fail OR types[1] IS DISTINCT FROM 'FASTQ')
