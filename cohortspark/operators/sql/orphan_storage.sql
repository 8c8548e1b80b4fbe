-- Storage directories that no current record owns.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
d AS (SELECT DISTINCT path, regexp_extract(path, '^/data/(experiments|analyses)/', 1) AS endpoint,
             regexp_extract(path, '([0-9]+)$', 1)::BIGINT AS pk
      FROM file_inventory WHERE kind = 'dir' AND regexp_matches(path, '^/data/(experiments|analyses)/[0-9]{2}/[0-9]{2}/[0-9]+$')),
o AS (SELECT * FROM d WHERE NOT EXISTS (
        SELECT 1 FROM e WHERE d.endpoint = 'experiments' AND e.storage_url = d.path) AND NOT EXISTS (
        SELECT 1 FROM a WHERE d.endpoint = 'analyses' AND a.storage_url = d.path)),
f AS (SELECT DISTINCT path, size FROM file_inventory WHERE kind = 'file')
SELECT o.path, o.endpoint, o.pk, coalesce(sum(coalesce(f.size, 0)), 0)::BIGINT AS bytes, count(f.path) AS n_files
FROM o LEFT JOIN f ON starts_with(f.path, o.path || '/') GROUP BY ALL
