-- Repeats, versions and records per exported table.
WITH t AS (SELECT 'individuals' AS table_name, pk, modified FROM individuals UNION ALL
           SELECT 'samples', pk, modified FROM samples UNION ALL
           SELECT 'experiments', pk, modified FROM experiments UNION ALL
           SELECT 'analyses', pk, modified FROM analyses),
v AS (SELECT table_name, pk, count(DISTINCT modified) AS nv FROM t GROUP BY ALL)
SELECT t.table_name, count(*) AS n_rows, count(DISTINCT t.pk) AS n_records,
       count(*) - count(DISTINCT (t.pk, t.modified)) AS n_repeats,
       count(DISTINCT (t.pk, t.modified)) - count(DISTINCT t.pk) AS n_versions,
       (SELECT count(*) FROM v WHERE v.table_name = t.table_name AND nv > 1) AS n_changed
FROM t GROUP BY t.table_name
