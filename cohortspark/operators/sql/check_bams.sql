-- Requests with members lacking an alignment for the application's assembly.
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
       FROM mem LEFT JOIN e ON e.pk = mem.epk LEFT JOIN s ON s.pk = e.sample_pk LEFT JOIN i ON i.pk = s.individual_pk)
SELECT req.pk AS analysis_pk, 'bams' AS rule, list_sort(list(mf.epk)) AS missing FROM req JOIN mf ON mf.pk = req.pk
WHERE list_contains(req.rules, 'bams') AND (NOT found OR req.assembly IS NULL
  OR NOT list_contains(list_transform(coalesce(mf.bam_files, []), lambda b: b.assembly), req.assembly.name))
GROUP BY req.pk
