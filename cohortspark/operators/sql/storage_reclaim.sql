-- Files in analysis storage by owner and class.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
f AS (SELECT DISTINCT ON (path) path, owner, size FROM file_inventory WHERE kind = 'file' AND starts_with(path, '/data/analyses/')),
o AS (SELECT f.path, arg_min(a.status, (-length(a.storage_url), a.pk)) AS status, count(*) AS n
      FROM f JOIN a ON a.storage_url <> '' AND starts_with(f.path, a.storage_url || '/') GROUP BY f.path),
k AS (SELECT results, unnest(json_keys(results)) AS key FROM a WHERE status = 'SUCCEEDED' AND json_type(results) = 'OBJECT'),
u AS (SELECT x.r.file_url AS path FROM e, unnest(raw_data) x(r) UNION SELECT x.b.url FROM e, unnest(bam_files) x(b)
      UNION SELECT json_extract_string(results, '$."' || key || '"') FROM k WHERE json_type(results, '$."' || key || '"') = 'VARCHAR'),
c AS (SELECT f.owner, f.size, CASE WHEN f.path IN (FROM u WHERE path IS NOT NULL) THEN 'in_use' WHEN o.n IS NULL THEN 'orphan'
             WHEN o.status IN ('FAILED', 'REJECTED') THEN 'failed' WHEN o.status = 'SUCCEEDED' THEN 'leftover' ELSE 'active' END AS class
      FROM f LEFT JOIN o USING (path))
SELECT owner, class, count(*) AS n_files, sum(coalesce(size, 0))::BIGINT AS bytes FROM c GROUP BY ALL
