-- Records that derive from withdrawn individuals, by a recursive closure, with their stored bytes.
WITH RECURSIVE i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
wi AS (SELECT pk FROM i WHERE list_contains(tags, 'consent-withdrawn')),
ws AS (SELECT pk FROM s WHERE individual_pk IN (FROM wi)),
we AS (SELECT pk, storage_url FROM e WHERE sample_pk IN (FROM ws)),
up AS (SELECT unnest(upstream) AS src, pk AS dst FROM a),
mem AS (SELECT DISTINCT t.pk AS src, m.pk AS dst
        FROM (SELECT pk, application_pk, unnest(targets) AS x FROM a) t
        JOIN (SELECT pk AS x, unnest(project_pks) AS p FROM e) q USING (x)
        JOIN a m ON m.project_pk = q.p AND m.application_pk = t.application_pk),
edge AS (FROM up UNION FROM mem),
wa AS (SELECT pk FROM a WHERE individual_pk IN (FROM wi)
          OR list_has_any(list_concat(targets, "references"), (SELECT coalesce(list(pk), []) FROM we))
       UNION SELECT dst FROM wa JOIN edge ON edge.src = wa.pk),
r AS (SELECT 'individuals' AS endpoint, pk, NULL::VARCHAR AS storage_url FROM wi UNION ALL SELECT 'samples', pk, NULL FROM ws
      UNION ALL SELECT 'experiments', pk, storage_url FROM we
      UNION ALL SELECT 'analyses', pk, storage_url FROM a WHERE pk IN (FROM wa)),
f AS (SELECT DISTINCT path, size FROM file_inventory WHERE kind = 'file')
SELECT r.endpoint, r.pk, r.storage_url, coalesce(sum(coalesce(f.size, 0)) FILTER (f.path IS NOT NULL), 0)::BIGINT AS bytes, count(f.path) AS n_files
FROM r LEFT JOIN f ON r.storage_url <> '' AND starts_with(f.path, r.storage_url || '/') GROUP BY ALL
