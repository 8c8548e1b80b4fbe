-- Analyses breaking a target/reference count rule of their application.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
r AS (SELECT a.pk, len(list_distinct(a.targets)) AS nt, len(list_distinct(coalesce(a.references, []))) AS nr, p.rules
      FROM a JOIN applications p ON p.pk = a.application_pk WHERE len(coalesce(a.targets, [])) > 0)
SELECT pk AS analysis_pk, 'one_target' AS rule FROM r WHERE list_contains(rules, 'one_target') AND nt <> 1 UNION ALL
SELECT pk, 'one_target_no_reference' FROM r WHERE list_contains(rules, 'one_target_no_reference') AND NOT (nt = 1 AND nr = 0)
UNION ALL
SELECT pk, 'at_least_one_target_one_reference' FROM r
WHERE list_contains(rules, 'at_least_one_target_one_reference') AND NOT (nt >= 1 AND nr >= 1)
