-- New CREATED germline analyses for experiments ready to run with no existing analysis.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
single AS (SELECT a.*, list_distinct(a.targets) AS tset FROM a WHERE len(list_distinct(a.targets)) = 1),
up AS (SELECT e.pk AS e_pk, e.sample_pk, e.technique.category AS tcat,
              (SELECT max(x.pk) FROM single x WHERE x.tset[1] = e.pk AND x.application_pk IN
                 (SELECT pk FROM applications WHERE name = 'ALIGN_DNA' AND assembly.name = 'HGA1')) AS up_pk FROM e),
ok AS (SELECT up.* FROM up JOIN a x ON x.pk = up.up_pk LEFT JOIN s ON s.pk = up.sample_pk
       WHERE json_valid(x.results) AND json_type(x.results) = 'OBJECT' AND json_exists(x.results, '$.bam')
         AND x.status = 'SUCCEEDED' AND s.category = 'NORMAL' AND up.tcat = 'DNA'),
new AS (SELECT ok.* FROM ok WHERE NOT EXISTS (SELECT 1 FROM single x WHERE x.application_pk = 13 AND x.tset[1] = ok.e_pk
          AND len(coalesce(x."references", [])) = 0 AND list_contains(x.upstream, ok.up_pk))),
k AS (SELECT new.*, (SELECT max(pk) FROM analyses) + row_number() OVER (ORDER BY e_pk) AS pk FROM new),
d AS (SELECT *, lpad(pk::VARCHAR, greatest(4, length(pk::VARCHAR))::INTEGER, '0') AS dd FROM k)
SELECT pk, 13::BIGINT AS application_pk, [e_pk] AS targets, []::BIGINT[] AS "references", [up_pk] AS upstream,
       'CREATED' AS status, '/data/analyses/' || dd[length(dd) - 3:length(dd) - 2] || '/' || dd[length(dd) - 1:] || '/'
       || pk::VARCHAR AS storage_url FROM d
