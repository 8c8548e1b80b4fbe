-- Analyses reaching a failed or rejected analysis through upstream links.
WITH RECURSIVE a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ed AS (SELECT DISTINCT a.pk, u.up FROM a, unnest(a.upstream) u(up) WHERE u.up IN (SELECT pk FROM a)),
r(src, dst, depth) AS (
  SELECT ed.pk, ed.up, 1 FROM ed WHERE ed.up IN (SELECT pk FROM a WHERE status IN ('FAILED', 'REJECTED'))
  UNION
  SELECT ed.pk, r.dst, r.depth + 1 FROM r JOIN ed ON ed.up = r.src WHERE r.depth < 50)
SELECT src AS pk, min(depth)::INTEGER AS depth, count(DISTINCT dst) AS n_roots FROM r GROUP BY src
