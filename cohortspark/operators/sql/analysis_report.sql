-- Projects, methods and member labels of every analysis.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT DISTINCT a.pk, 'target' AS role, t AS epk FROM a, unnest(a.targets) u(t) UNION
      SELECT DISTINCT a.pk, 'reference', r FROM a, unnest(a.references) u(r)),
j AS (SELECT m.*, e.system_id, e.project_pks, e.technique.method AS method FROM m LEFT JOIN e ON e.pk = m.epk),
g AS (SELECT pk, list_sort(list_distinct(flatten(list(coalesce(project_pks, []))))) AS ps,
             list_sort(list_distinct(list(method) FILTER (method IS NOT NULL))) AS ms,
             count(*) FILTER (role = 'target') AS nt, count(*) FILTER (role = 'reference') AS nr,
             list_sort(list(system_id) FILTER (role = 'target' AND system_id IS NOT NULL)) AS ts,
             list_sort(list(system_id) FILTER (role = 'reference' AND system_id IS NOT NULL)) AS rs
      FROM j GROUP BY pk)
SELECT a.pk AS analysis_pk, coalesce(array_to_string(list_transform(g.ps, lambda x: x::VARCHAR), ','), '') AS projects,
       coalesce(array_to_string(g.ms, ','), '') AS methods,
       CASE WHEN coalesce(g.nt, 0) BETWEEN 1 AND 2 THEN array_to_string(g.ts, ' ')
            ELSE coalesce(g.nt, 0)::VARCHAR || ' experiments' END AS targets_label,
       CASE WHEN coalesce(g.nr, 0) BETWEEN 1 AND 2 THEN array_to_string(g.rs, ' ')
            ELSE coalesce(g.nr, 0)::VARCHAR || ' experiments' END AS references_label
FROM a LEFT JOIN g ON g.pk = a.pk
