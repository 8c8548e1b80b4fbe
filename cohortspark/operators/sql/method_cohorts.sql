-- Analyses grouped by the set of their targets' methods.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
t AS (SELECT DISTINCT a.pk, a.application_pk, u.t AS epk FROM a, unnest(a.targets) u(t)),
j AS (SELECT t.*, e.technique.method AS method, e.project_pks FROM t LEFT JOIN e ON e.pk = t.epk),
k AS (SELECT pk, array_to_string(list_sort(list_distinct(list(method) FILTER (method IS NOT NULL))), '|') AS methods
      FROM j GROUP BY pk),
r AS (SELECT j.*, coalesce(k.methods, '') AS methods FROM j JOIN k ON k.pk = j.pk)
SELECT application_pk, methods, count(DISTINCT pk) AS n_analyses,
       (SELECT count(DISTINCT p) FROM r r2, unnest(r2.project_pks) u(p)
        WHERE r2.application_pk = r.application_pk AND r2.methods = r.methods) AS n_projects,
       count(DISTINCT epk) AS n_targets
FROM r GROUP BY application_pk, methods
