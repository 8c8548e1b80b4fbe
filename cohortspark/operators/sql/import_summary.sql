-- Each experiment labelled skipped, matched or missing after an import.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(system_id, '') <> ''),
f AS (SELECT DISTINCT path, translate(path, '-. ', '___') AS norm FROM file_inventory WHERE kind = 'file' AND starts_with(path, '/lab/')),
m AS (SELECT f.path, arg_min(ids.pk, (instr(f.norm, ids.norm || '_'), ids.pk)) AS epk FROM f, ids
      WHERE instr(f.norm, ids.norm || '_') > 0 GROUP BY f.path),
typed AS (SELECT * FROM m WHERE regexp_matches(path, '\.(bam|cram|png|jpe?g|tiff|dicom|pdf|html|md5|ya?ml)$')
          OR regexp_matches(path, '\.(tsv|csv|txt)(\.gz)?$') OR regexp_matches(path, '\.f(ast)?q(\.gz)?$')),
n AS (SELECT epk, count(*) AS c FROM typed GROUP BY epk)
SELECT e.pk AS experiment_pk,
       CASE WHEN len(coalesce(e.raw_data, [])) > 0 THEN 'skipped' WHEN n.c > 0 THEN 'matched' ELSE 'missing' END AS label,
       CASE WHEN len(coalesce(e.raw_data, [])) > 0 THEN 0 ELSE coalesce(n.c, 0) END AS n_files
FROM e LEFT JOIN n ON n.epk = e.pk
