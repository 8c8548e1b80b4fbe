-- Sharded storage directories for records without one.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
r AS (SELECT 'experiments' AS endpoint, pk, storage_url FROM e UNION ALL
      SELECT 'analyses', pk, storage_url FROM a),
d AS (SELECT *, lpad(pk::VARCHAR, greatest(4, length(pk::VARCHAR))::INTEGER, '0') AS d FROM r WHERE storage_url IS NULL)
SELECT endpoint, pk, '/data/' || endpoint || '/' || d[length(d) - 3:length(d) - 2] || '/' || d[length(d) - 1:] || '/'
       || pk::VARCHAR AS storage_url FROM d
