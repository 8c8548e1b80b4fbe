-- Path-valued results of succeeded analyses that are missing, directories, links or empty.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
o AS (SELECT pk, results FROM a WHERE status = 'SUCCEEDED' AND json_valid(results) AND json_type(results) = 'OBJECT'),
kv AS (SELECT o.pk, k AS result_key, json_extract_string(o.results, '$."' || k || '"') AS path,
              json_type(o.results, '$."' || k || '"') AS t FROM o, unnest(json_keys(o.results)) u(k)),
inv AS (SELECT DISTINCT ON (path) path, kind, size FROM file_inventory)
SELECT kv.pk AS analysis_pk, kv.result_key, kv.path,
       CASE WHEN inv.path IS NULL THEN 'missing' WHEN inv.kind = 'dir' THEN 'directory' WHEN inv.kind = 'link' THEN 'link'
            WHEN coalesce(inv.size, 0) = 0 THEN 'empty' END AS problem
FROM kv LEFT JOIN inv ON inv.path = kv.path
WHERE kv.t = 'VARCHAR' AND starts_with(kv.path, '/') AND (inv.path IS NULL OR inv.kind <> 'file' OR coalesce(inv.size, 0) = 0)
