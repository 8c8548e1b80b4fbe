-- Results rebuilt from built-in logs, newest pattern files and stored computed values.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT a.*, CASE WHEN project_pk IS NOT NULL THEN 'project' WHEN individual_pk IS NOT NULL THEN 'individual'
                       ELSE 'analysis' END AS level FROM a
      WHERE status IN ('SUCCEEDED', 'IN_PROGRESS') AND storage_url IS NOT NULL),
spec AS (SELECT p.pk AS application_pk, u.r.level, u.r.result_key, u.r.pattern, u.r.exclude, coalesce(u.r.optional, false) AS optional
         FROM applications p, unnest(p.results) u(r)),
f AS (SELECT DISTINCT ON (path) path, modified FROM file_inventory WHERE kind = 'file'),
w AS (SELECT s.pk, s.storage_url, spec.* FROM s JOIN spec ON spec.application_pk = s.application_pk AND spec.level = s.level),
h AS (SELECT w.pk, w.result_key, f.path, f.modified FROM w JOIN f ON starts_with(f.path, w.storage_url || '/')
      WHERE w.pattern IS NOT NULL AND regexp_full_match(regexp_extract(f.path, '[^/]*$'),
              '^' || replace(regexp_replace(w.pattern, '([\\^$.|?+()\[\]{}])', '\\\1', 'g'), '*', '.*') || '$')
        AND (w.exclude IS NULL OR NOT contains(f.path[length(w.storage_url) + 2:], w.exclude))),
b AS (SELECT pk, result_key, arg_min(path, (-epoch_us(modified), path)) AS path FROM h GROUP BY ALL),
pattern AS (SELECT w.pk, w.result_key, b.path AS value, 2 AS prio, 'pattern' AS source FROM w
            LEFT JOIN b ON b.pk = w.pk AND b.result_key = w.result_key
            WHERE w.pattern IS NOT NULL AND (b.path IS NOT NULL OR w.optional)),
builtin AS (SELECT s.pk, k AS result_key, s.storage_url || x AS value, 1 AS prio, 'builtin' AS source
            FROM s, (VALUES ('command_log', '/head_job.log'), ('command_err', '/head_job.err'), ('command_script', '/head_job.sh')) t(k, x)),
computed AS (SELECT w.pk, w.result_key, json_extract_string(s.results, '$."' || w.result_key || '"') AS value, 3 AS prio,
                    'computed' AS source FROM w JOIN s ON s.pk = w.pk
             WHERE w.pattern IS NULL AND json_valid(s.results) AND json_type(s.results) = 'OBJECT'
               AND json_exists(s.results, '$."' || w.result_key || '"')),
allr AS (SELECT * FROM builtin UNION ALL SELECT * FROM pattern UNION ALL SELECT * FROM computed),
best AS (SELECT pk, result_key, arg_max(value, prio) AS value, arg_max(source, prio) AS source FROM allr GROUP BY ALL),
bad AS (SELECT DISTINCT w.pk FROM w WHERE NOT EXISTS (SELECT 1 FROM best WHERE best.pk = w.pk AND best.result_key = w.result_key))
SELECT pk AS analysis_pk, result_key, value, source, pk NOT IN (SELECT pk FROM bad) AS ok FROM best
