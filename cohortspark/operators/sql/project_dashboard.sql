-- Per project counts and raw data volume.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
pe AS (SELECT DISTINCT p.g AS project_pk, e.pk, e.sample_pk,
              coalesce(list_sum(list_transform(e.raw_data, lambda r: coalesce(r.hash_value, 0))), 0) AS raw
       FROM e, unnest(e.project_pks) p(g)),
es AS (SELECT project_pk, count(*) AS ne, count(DISTINCT s.individual_pk) AS ni, sum(raw) AS rb
       FROM pe LEFT JOIN s ON s.pk = pe.sample_pk GROUP BY project_pk),
pa AS (SELECT DISTINCT pe.project_pk, a.pk, a.status FROM a JOIN pe ON list_contains(a.targets, pe.pk)),
ast AS (SELECT project_pk, count(*) AS na, count(*) FILTER (status = 'SUCCEEDED') AS ns,
               count(*) FILTER (status = 'FAILED') AS nf FROM pa GROUP BY project_pk)
SELECT p.pk AS project_pk, trim(p.title) AS title, coalesce(ne, 0) AS n_experiments, coalesce(ni, 0) AS n_individuals,
       coalesce(rb, 0)::BIGINT AS raw_bytes, coalesce(na, 0) AS n_analyses, coalesce(ns, 0) AS n_succeeded,
       coalesce(nf, 0) AS n_failed
FROM projects p LEFT JOIN es ON es.project_pk = p.pk LEFT JOIN ast ON ast.project_pk = p.pk
