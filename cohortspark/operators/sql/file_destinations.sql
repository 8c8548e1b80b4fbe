-- Destinations of imported files, flagging ones claimed twice.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, system_id, storage_url, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(system_id, '') <> ''),
f AS (SELECT DISTINCT path, translate(path, '-. ', '___') AS norm FROM file_inventory WHERE kind = 'file' AND starts_with(path, '/lab/')),
m AS (SELECT f.path, ids.pk, ids.system_id, ids.storage_url FROM f, ids WHERE instr(f.norm, ids.norm || '_') > 0
      QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY instr(f.norm, ids.norm || '_'), ids.pk) = 1),
t AS (SELECT * FROM m WHERE regexp_matches(path, '\.(bam|cram|png|jpe?g|tiff|dicom|pdf|html|md5|ya?ml)$')
      OR regexp_matches(path, '\.(tsv|csv|txt)(\.gz)?$') OR regexp_matches(path, '\.f(ast)?q(\.gz)?$')),
d AS (SELECT path, pk, regexp_extract(path, '[^/]*$') AS base, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, system_id,
             storage_url, lpad(pk::VARCHAR, greatest(4, length(pk::VARCHAR))::INTEGER, '0') AS k FROM t),
x AS (SELECT path, pk, coalesce(storage_url, '/data/experiments/' || k[length(k) - 3:length(k) - 2] || '/' || k[length(k) - 1:]
             || '/' || pk::VARCHAR) || '/data/' || CASE WHEN starts_with(base, system_id) THEN base
             ELSE system_id || '_' || md5(dir)[1:8] || '_' || base END AS destination FROM d)
SELECT path AS source_path, pk AS experiment_pk, destination, count(*) OVER (PARTITION BY destination) > 1 AS collision FROM x
