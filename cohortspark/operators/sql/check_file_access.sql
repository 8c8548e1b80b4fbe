-- Matched files that are unreadable, or owned by someone other than svc_import.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(system_id, '') <> ''),
f AS (SELECT DISTINCT ON (path) path, owner, readable, translate(path, '-. ', '___') AS norm FROM file_inventory
      WHERE kind = 'file' AND starts_with(path, '/lab/')),
m AS (SELECT f.path, f.owner, f.readable, ids.pk FROM f, ids WHERE instr(f.norm, ids.norm || '_') > 0
      QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY instr(f.norm, ids.norm || '_'), ids.pk) = 1),
t AS (SELECT * FROM m WHERE regexp_matches(path, '\.(bam|cram|png|jpe?g|tiff|dicom|pdf|html|md5|ya?ml)$')
      OR regexp_matches(path, '\.(tsv|csv|txt)(\.gz)?$') OR regexp_matches(path, '\.f(ast)?q(\.gz)?$'))
SELECT path AS source_path, pk AS experiment_pk, owner,
       CASE WHEN readable = false THEN 'unreadable' WHEN owner IS DISTINCT FROM 'svc_import' THEN 'not_owner' END AS problem
FROM t WHERE readable = false OR owner IS DISTINCT FROM 'svc_import'
