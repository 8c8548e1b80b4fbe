-- Failed analyses' output directories and their trash destination.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
k AS (SELECT pk, storage_url, lpad(pk::VARCHAR, greatest(4, length(pk::VARCHAR))::INTEGER, '0') AS d FROM a
      WHERE status = 'FAILED' AND storage_url IN (SELECT path FROM file_inventory WHERE kind = 'dir'))
SELECT pk, storage_url, '/data/.analyses_trash/analyst01/' || d[length(d) - 3:length(d) - 2] || '/' || d[length(d) - 1:]
       || '/' || pk::VARCHAR || '/primary_key_' || pk::VARCHAR || '__date_2027-01-01T00:00:00+00:00' AS trash_path
FROM k
