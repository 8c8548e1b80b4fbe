-- Newest file matching each declared result pattern below each analysis directory.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
w AS (SELECT a.pk, a.storage_url, u.r.result_key, u.r.pattern, u.r.exclude, coalesce(u.r.optional, false) AS optional
      FROM a JOIN applications p ON p.pk = a.application_pk, unnest(p.results) u(r)
      WHERE coalesce(a.storage_url, '') <> '' AND u.r.pattern IS NOT NULL AND u.r.level =
        CASE WHEN a.project_pk IS NOT NULL THEN 'project' WHEN a.individual_pk IS NOT NULL THEN 'individual' ELSE 'analysis' END),
f AS (SELECT DISTINCT ON (path) path, modified FROM file_inventory WHERE kind = 'file'),
h AS (SELECT w.pk, w.result_key, f.path, f.modified FROM w JOIN f ON starts_with(f.path, w.storage_url || '/')
      WHERE regexp_full_match(regexp_extract(f.path, '[^/]*$'),
              '^' || replace(regexp_replace(w.pattern, '([\\^$.|?+()\[\]{}])', '\\\1', 'g'), '*', '.*') || '$')
        AND (w.exclude IS NULL OR NOT contains(f.path[length(w.storage_url) + 2:], w.exclude))),
b AS (SELECT pk, result_key, arg_min(path, (-epoch_us(modified), path)) AS path FROM h GROUP BY ALL)
SELECT w.pk AS analysis_pk, w.result_key, b.path, CASE WHEN b.path IS NULL AND NOT w.optional THEN 'missing' END AS error
FROM w LEFT JOIN b ON b.pk = w.pk AND b.result_key = w.result_key
