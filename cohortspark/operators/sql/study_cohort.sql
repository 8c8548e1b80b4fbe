-- Tumours with the newest matched variant calls and the newest gene expression.
WITH i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT a.*, p.name FROM (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1) a
      JOIN applications p ON p.pk = a.application_pk WHERE a.status = 'SUCCEEDED'),
t AS (SELECT s.pk AS sample_pk, s.individual_pk FROM s JOIN i ON i.pk = s.individual_pk
      WHERE s.category = 'TUMOR' AND NOT list_contains(i.tags, 'consent-withdrawn')),
hit AS (SELECT DISTINCT a.pk, a.name, t.* FROM (SELECT pk, name, unnest(targets) AS x FROM a) a JOIN e ON e.pk = a.x
        JOIN t ON t.sample_pk = e.sample_pk),
ref AS (SELECT a.pk, s.category, s.individual_pk FROM (SELECT pk, unnest("references") AS x FROM a) a
        LEFT JOIN e ON e.pk = a.x LEFT JOIN s ON s.pk = e.sample_pk),
c AS (SELECT sample_pk, max(pk) AS calls_pk FROM hit WHERE name = 'CALL_SNV' AND pk IN (SELECT pk FROM ref)
      AND NOT EXISTS (SELECT 1 FROM ref WHERE ref.pk = hit.pk
                      AND (ref.category IS DISTINCT FROM 'NORMAL' OR ref.individual_pk IS DISTINCT FROM hit.individual_pk))
      GROUP BY sample_pk),
x AS (SELECT sample_pk, max(pk) AS expression_pk FROM hit WHERE name = 'EXPR_QUANT' GROUP BY sample_pk)
SELECT t.sample_pk, t.individual_pk, c.calls_pk, x.expression_pk,
       CASE WHEN calls_pk IS NULL AND expression_pk IS NULL THEN 'nothing' WHEN calls_pk IS NULL THEN 'no_calls'
            WHEN expression_pk IS NULL THEN 'no_expression' ELSE 'ready' END AS state
FROM t LEFT JOIN c USING (sample_pk) LEFT JOIN x USING (sample_pk)
