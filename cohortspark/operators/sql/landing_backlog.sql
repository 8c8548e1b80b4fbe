-- Per landing run folder: waiting files, bytes, matches and age.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(system_id, '') <> ''),
f AS (SELECT DISTINCT ON (path) path, size, modified, regexp_extract(path, '^(/lab/landing/[^/]+/[^/]+)/.+', 1) AS folder,
             translate(path, '-. ', '___') AS norm FROM file_inventory WHERE kind = 'file'),
m AS (SELECT f.path, arg_min(ids.pk, (instr(f.norm, ids.norm || '_'), ids.pk)) AS epk FROM f, ids
      WHERE instr(f.norm, ids.norm || '_') > 0 GROUP BY f.path)
SELECT folder, count(*) AS n_files, coalesce(sum(coalesce(size, 0)), 0)::BIGINT AS bytes, count(m.epk) AS n_matched,
       count(DISTINCT m.epk) AS n_experiments, min(modified) AS oldest
FROM f LEFT JOIN m ON m.path = f.path WHERE folder <> '' GROUP BY folder
