-- Directories and required outputs of succeeded analyses, each matched against the whole listing.
WITH RECURSIVE a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
f AS (SELECT DISTINCT ON (path) * FROM file_inventory),
w AS (SELECT path, path AS at, 0 AS n FROM f UNION ALL SELECT w.path, f.link_target, n + 1 FROM w JOIN f ON f.path = w.at AND f.kind = 'link' WHERE n < 64),
t AS (SELECT w.path, f.kind, f.size FROM w JOIN f ON f.path = w.at AND f.kind <> 'link'),
l AS (SELECT f.path, t.kind, t.size FROM f LEFT JOIN t USING (path)),
q AS (SELECT DISTINCT a.pk, a.storage_url, u.r.pattern AS g FROM a JOIN applications p ON p.pk = a.application_pk, unnest(p.results) u(r)
      WHERE a.status = 'SUCCEEDED' AND a.storage_url <> '' AND u.r.pattern IS NOT NULL AND NOT coalesce(u.r.optional, false)
        AND u.r.level = CASE WHEN a.project_pk IS NOT NULL THEN 'project' WHEN a.individual_pk IS NOT NULL THEN 'individual' ELSE 'analysis' END),
p AS (SELECT pk, storage_url AS pattern, 'dirs' AS expects, path, kind, size
      FROM a LEFT JOIN l ON l.path = a.storage_url WHERE status = 'SUCCEEDED' AND storage_url <> ''
      UNION ALL
      SELECT pk, storage_url || '/' || g, 'files', path, kind, size
      FROM q LEFT JOIN l ON starts_with(l.path, storage_url || '/') AND (NOT starts_with(l.path[length(storage_url) + 2:], '.') OR starts_with(g, '.'))
        AND regexp_full_match(l.path[length(storage_url) + 2:], replace(replace(g, '.', '\.'), '*', '[^/]*')))
SELECT pk AS analysis_pk, pattern, expects, count(path) AS n_matches,
       CASE WHEN count(path) = 0 THEN 'no_match'
            WHEN count(*) FILTER (coalesce(kind, '') <> CASE expects WHEN 'dirs' THEN 'dir' ELSE 'file' END) > 0 THEN 'wrong_kind'
            WHEN count(*) FILTER (kind = 'file' AND coalesce(size, 0) = 0) > 0 THEN 'empty' END AS problem
FROM p GROUP BY ALL
