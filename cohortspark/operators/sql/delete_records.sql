-- Rejected analyses deleted or refused, and the links that go with them.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
c AS (SELECT pk FROM a WHERE status = 'REJECTED'),
refs AS (SELECT DISTINCT a.pk AS referrer, u.up FROM a, unnest(a.upstream) u(up)),
in_use AS (SELECT DISTINCT c.pk FROM c JOIN refs ON refs.up = c.pk WHERE refs.referrer NOT IN (SELECT pk FROM c)),
del AS (SELECT pk FROM c WHERE pk NOT IN (SELECT pk FROM in_use))
SELECT 'analyses' AS table_name, pk, 'deleted' AS action FROM del UNION ALL
SELECT 'analyses', pk, 'in_use' FROM in_use UNION ALL
SELECT DISTINCT 'analyses', referrer, 'upstream_trimmed' FROM refs
  WHERE up IN (SELECT pk FROM del) AND referrer NOT IN (SELECT pk FROM del) UNION ALL
SELECT DISTINCT 'experiments', e.pk, 'bam_removed' FROM e, unnest(e.bam_files) u(b)
  WHERE u.b.analysis_pk IN (SELECT pk FROM del)
