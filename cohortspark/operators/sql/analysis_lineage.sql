-- Every ancestor of every analysis with the fewest edges to it.
WITH RECURSIVE a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ed AS (SELECT DISTINCT a.pk, u.up FROM a, unnest(a.upstream) u(up) WHERE u.up IN (SELECT pk FROM a)),
r(src, dst, depth) AS (
  SELECT pk, up, 1 FROM ed
  UNION
  SELECT r.src, ed.up, r.depth + 1 FROM r JOIN ed ON ed.pk = r.dst WHERE r.depth < 50),
m AS (SELECT src, dst, min(depth) AS depth FROM r GROUP BY ALL)
SELECT m.src AS pk, m.dst AS ancestor_pk, m.depth::INTEGER AS depth, a.application_pk AS ancestor_application_pk,
       a.status AS ancestor_status FROM m JOIN a ON a.pk = m.dst
