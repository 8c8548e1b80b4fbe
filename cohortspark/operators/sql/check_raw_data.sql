-- Analyses with members lacking raw data where the application requires it.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT DISTINCT a.pk, u.x FROM a JOIN applications p ON p.pk = a.application_pk,
        unnest(list_concat(a.targets, coalesce(a.references, []))) u(x)
      WHERE list_contains(p.rules, 'has_raw_data') AND len(coalesce(a.targets, [])) > 0)
SELECT m.pk AS analysis_pk, 'has_raw_data' AS rule, count(*) AS n_without FROM m LEFT JOIN e ON e.pk = m.x
WHERE e.pk IS NULL OR len(coalesce(e.raw_data, [])) = 0 GROUP BY m.pk
