-- New alignments from succeeded results flagged as BAM, the lowest analysis winning.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
spec AS (SELECT DISTINCT p.pk AS application_pk, u.r.result_key, p.assembly.name AS assembly
         FROM applications p, unnest(p.results) u(r) WHERE p.assembly IS NOT NULL AND u.r.store_as_bam),
c AS (SELECT a.pk AS analysis_pk, a.targets[1] AS experiment_pk, spec.assembly,
             json_extract_string(a.results, '$."' || spec.result_key || '"') AS url
      FROM a JOIN spec ON spec.application_pk = a.application_pk
      WHERE a.status = 'SUCCEEDED' AND len(coalesce(a.targets, [])) > 0 AND json_valid(a.results)
        AND json_type(a.results) = 'OBJECT' AND json_type(a.results, '$."' || spec.result_key || '"') = 'VARCHAR'),
k AS (SELECT c.* FROM c JOIN e ON e.pk = c.experiment_pk
      WHERE NOT list_contains(list_transform(coalesce(e.bam_files, []), lambda b: b.assembly), c.assembly))
SELECT experiment_pk, assembly, arg_min(url, analysis_pk) AS url, min(analysis_pk) AS analysis_pk FROM k GROUP BY ALL
