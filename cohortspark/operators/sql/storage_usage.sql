-- Bytes and files below each record's storage directory, by prefix test.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
r AS (SELECT 'experiments' AS endpoint, pk, storage_url FROM e WHERE coalesce(storage_url, '') <> '' UNION ALL
      SELECT 'analyses', pk, storage_url FROM a WHERE coalesce(storage_url, '') <> ''),
f AS (SELECT DISTINCT path, size FROM file_inventory WHERE kind = 'file')
SELECT r.endpoint, r.pk, coalesce(sum(coalesce(f.size, 0)), 0)::BIGINT AS bytes, count(f.path) AS n_files
FROM r LEFT JOIN f ON starts_with(f.path, r.storage_url || '/') GROUP BY r.endpoint, r.pk
