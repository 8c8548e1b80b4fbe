-- Files to hand over per project, with what is wrong with each on disk.
WITH i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
x AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT DISTINCT x.pk, unnest(x.project_pks) AS p FROM x JOIN s ON s.pk = x.sample_pk JOIN i ON i.pk = s.individual_pk
      WHERE NOT coalesce(list_contains(i.tags, 'consent-withdrawn'), false)),
ok AS (SELECT p, list(pk) AS pks FROM e GROUP BY p),
r AS (SELECT a.pk, ok.p, a.results FROM a, ok WHERE a.status = 'SUCCEEDED' AND len(a.targets) > 0
        AND list_has_all(ok.pks, list_concat(a.targets, a."references"))),
k AS (SELECT p, results, unnest(json_keys(results)) AS key FROM r WHERE json_type(results) = 'OBJECT'),
v AS (SELECT p, json_extract_string(results, '$."' || key || '"') AS path FROM k
      WHERE key NOT IN ('command_log', 'command_err', 'command_script')
        AND json_type(results, '$."' || key || '"') = 'VARCHAR'),
f AS (SELECT e.p, u.r.file_url AS path, 1 AS rank FROM e JOIN x USING (pk), unnest(x.raw_data) u(r)
      UNION ALL SELECT e.p, u.b.url, 2 FROM e JOIN x USING (pk), unnest(x.bam_files) u(b)
      UNION ALL SELECT p, path, 3 FROM v WHERE starts_with(path, '/')),
g AS (SELECT p, path, min(rank) AS rank FROM f WHERE path IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT ON (path) * FROM file_inventory)
SELECT g.p AS project_pk, g.path, ['raw', 'bam', 'result'][g.rank] AS kind, l.size,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN l.kind <> 'file' THEN 'not_file' WHEN NOT l.readable THEN 'unreadable'
            WHEN coalesce(l.size, 0) = 0 THEN 'empty' END AS problem
FROM g LEFT JOIN l USING (path)
