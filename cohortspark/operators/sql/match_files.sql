-- Each file path to the experiment awaiting data whose identifier occurs
-- first in it followed by a separator; the plain substring search.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, system_id AS identifier, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0
          AND system_id IS NOT NULL AND system_id <> ''),
f AS (SELECT DISTINCT path, translate(path, '-. ', '___') AS norm FROM file_inventory WHERE kind = 'file'),
hits AS (SELECT f.path, ids.pk, ids.identifier, instr(f.norm, ids.norm || '_') AS p FROM f, ids
         WHERE instr(f.norm, ids.norm || '_') > 0)
SELECT path, arg_min(pk, (p, pk)) AS experiment_pk, min(p)::INTEGER AS position,
       arg_min(identifier, (p, pk)) AS identifier
FROM hits GROUP BY path
