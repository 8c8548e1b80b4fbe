-- Rejected current rows with their first reason.
WITH i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ri AS (SELECT pk, CASE WHEN species IS NULL OR species NOT IN ('HUMAN', 'MOUSE') THEN 'bad_species' END AS reason FROM i),
rs AS (SELECT s.pk, CASE WHEN s.category IS NULL OR s.category NOT IN ('TUMOR', 'NORMAL') THEN 'bad_category'
                         WHEN ri.pk IS NULL THEN 'missing_parent'
                         WHEN ri.reason IS NOT NULL THEN 'rejected_parent' END AS reason
       FROM s LEFT JOIN ri ON ri.pk = s.individual_pk),
re AS (SELECT e.pk, CASE WHEN rs.pk IS NULL THEN 'missing_parent'
                         WHEN rs.reason IS NOT NULL THEN 'rejected_parent' END AS reason
       FROM e LEFT JOIN rs ON rs.pk = e.sample_pk)
SELECT 'individuals' AS table_name, pk, reason FROM ri WHERE reason IS NOT NULL UNION ALL
SELECT 'samples', pk, reason FROM rs WHERE reason IS NOT NULL UNION ALL
SELECT 'experiments', pk, reason FROM re WHERE reason IS NOT NULL
