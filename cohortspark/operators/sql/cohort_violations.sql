-- Every analysis re-validated against its application's rules in order.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
req AS (SELECT pk AS rid, application_pk, list_distinct(targets) AS t, list_distinct(coalesce("references", [])) AS r
        FROM a WHERE len(coalesce(targets, [])) > 0),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
beds AS (SELECT * FROM resources WHERE model = 'techniques'
         QUALIFY row_number() OVER (PARTITION BY owner, data_id ORDER BY registered DESC) = 1),
bedok AS (SELECT DISTINCT beds.owner, beds.data_id FROM beds JOIN file_inventory f ON f.path = beds.url AND f.kind = 'file'),
req2 AS (SELECT req.*, p.rules, p.methods, p.assembly FROM req JOIN applications p ON p.pk = req.application_pk),
mem AS (SELECT req2.rid, 'target' AS role, x AS epk FROM req2, unnest(req2.t) u(x) UNION ALL
        SELECT req2.rid, 'reference', x FROM req2, unnest(req2.r) u(x)),
mf AS (SELECT mem.*, e.pk IS NOT NULL AS found, e.technique AS tech, e.platform AS plat, e.raw_data, e.bam_files,
              s.pk IS NOT NULL AND e.pk IS NOT NULL AS s_found, s.category, s.custom_fields AS scf,
              CASE WHEN s.pk IS NOT NULL AND e.pk IS NOT NULL THEN s.individual_pk END AS ind,
              i.pk IS NOT NULL AND s.pk IS NOT NULL AND e.pk IS NOT NULL AS i_found, i.species
       FROM mem LEFT JOIN e ON e.pk = mem.epk LEFT JOIN s ON s.pk = e.sample_pk LEFT JOIN i ON i.pk = s.individual_pk),
mfx AS (SELECT mf.*, req2.methods, req2.assembly,
          coalesce(found AND tech.category = 'DNA', false) AS dna, coalesce(found AND tech.category = 'RNA', false) AS rna,
          found AND coalesce(list_contains(req2.methods, tech.method), false) AS method_ok,
          found AND len(coalesce(raw_data, [])) > 0 AS has_raw,
          coalesce(s_found AND category = 'NORMAL', false) AS normal,
          coalesce(s_found AND json_valid(scf) AND json_type(scf) = 'OBJECT' AND json_exists(scf, '$.is_pdx') AND
            CASE json_type(scf, '$.is_pdx') WHEN 'BOOLEAN' THEN json_extract_string(scf, '$.is_pdx') = 'true'
                 WHEN 'VARCHAR' THEN json_extract_string(scf, '$.is_pdx') <> '' WHEN 'NULL' THEN false
                 WHEN 'ARRAY' THEN json_array_length(scf, '$.is_pdx') > 0
                 WHEN 'OBJECT' THEN json_extract(scf, '$.is_pdx')::VARCHAR <> '{}'
                 ELSE json_extract_string(scf, '$.is_pdx')::DOUBLE <> 0 END, false) AS pdx,
          coalesce(req2.assembly IS NULL OR (i_found AND species = req2.assembly.species), false) AS species_ok,
          coalesce(found AND req2.assembly IS NOT NULL AND list_contains(list_transform(coalesce(bam_files, []), lambda b: b.assembly), req2.assembly.name), false) AS bam_ok,
          coalesce(found AND EXISTS (SELECT 1 FROM bedok WHERE bedok.owner = tech.slug AND bedok.data_id = req2.assembly.name || '_targets_bedfile'), false) AS bed_ok
        FROM mf JOIN req2 ON req2.rid = mf.rid),
agg AS (SELECT req2.rid, req2.rules, len(req2.t) AS nt, len(req2.r) AS nr, req2.t, req2.r,
          coalesce(bool_or(NOT dna), false) AS any_not_dna, coalesce(bool_or(NOT rna), false) AS any_not_rna,
          coalesce(bool_or(NOT method_ok), false) AS bad_method, coalesce(bool_or(NOT has_raw), false) AS without,
          list_filter(list_sort(list_distinct(flatten(list(list_transform(coalesce(raw_data, []), lambda x:
            CASE WHEN starts_with(x.file_type, 'FASTQ_') THEN 'FASTQ' ELSE x.file_type END))))), lambda x: x IS NOT NULL) AS types,
          coalesce(bool_or(NOT normal), false) AS not_normal, coalesce(bool_or(NOT pdx), false) AS not_pdx,
          coalesce(bool_or(NOT species_ok), false) AS bad_species, coalesce(bool_or(NOT bam_ok), false) AS bad_bam,
          coalesce(bool_or(NOT bed_ok), false) AS bad_bed,
          list_sort(list_distinct(list(tech.pk) FILTER (role = 'target' AND found))) AS tt,
          list_sort(list_distinct(list(tech.pk) FILTER (role = 'reference' AND found))) AS rt,
          list_sort(list_distinct(list(plat.pk) FILTER (role = 'target' AND found))) AS tp,
          list_sort(list_distinct(list(plat.pk) FILTER (role = 'reference' AND found))) AS rp,
          count(DISTINCT coalesce(ind, -1)) FILTER (role = 'target') AS nti, count(DISTINCT coalesce(ind, -1)) FILTER (role = 'reference') AS nri,
          min(coalesce(ind, -1)) FILTER (role = 'target') AS ti, min(coalesce(ind, -1)) FILTER (role = 'reference') AS ri
        FROM req2 LEFT JOIN mfx ON mfx.rid = req2.rid GROUP BY req2.rid, req2.rules, req2.t, req2.r),
fails AS (SELECT agg.rid, x.pos, x.rule FROM agg, unnest(agg.rules) WITH ORDINALITY x(rule, pos)
  WHERE CASE x.rule
    WHEN 'pair' THEN NOT (nt = 1 AND nr = 1 AND t[1] <> r[1])
    WHEN 'dna_pair' THEN NOT (nt = 1 AND nr = 1 AND t[1] <> r[1]) OR any_not_dna
    WHEN 'one_target' THEN nt <> 1
    WHEN 'one_target_no_reference' THEN NOT (nt = 1 AND nr = 0)
    WHEN 'at_least_one_target_one_reference' THEN NOT (nt >= 1 AND nr >= 1)
    WHEN 'has_raw_data' THEN without
    WHEN 'single_data_type' THEN without OR len(types) <> 1
    WHEN 'fastq_only' THEN without OR len(types) <> 1 OR types[1] <> 'FASTQ'
    WHEN 'dna_only' THEN any_not_dna WHEN 'rna_only' THEN any_not_rna
    WHEN 'methods' THEN bad_method WHEN 'normals_only' THEN not_normal WHEN 'pdx_only' THEN not_pdx
    WHEN 'species' THEN bad_species
    WHEN 'same_technique' THEN NOT (len(coalesce(tt, [])) = 1 AND len(coalesce(rt, [])) = 1 AND tt = rt)
    WHEN 'same_platform' THEN NOT (len(coalesce(tp, [])) = 1 AND len(coalesce(rp, [])) = 1 AND tp = rp)
    WHEN 'individuals' THEN nr > 0 AND NOT (nti = 1 AND nri = 1 AND ti = ri)
    WHEN 'bams' THEN bad_bam WHEN 'beds' THEN bad_bed ELSE false END)
SELECT req.rid AS analysis_pk, req.application_pk, arg_min(fails.rule, fails.pos) AS first_rule, count(fails.rule) AS n_failed
FROM req LEFT JOIN fails ON fails.rid = req.rid GROUP BY req.rid, req.application_pk
