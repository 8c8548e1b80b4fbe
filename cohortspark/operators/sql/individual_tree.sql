-- Each individual with its samples and their experiments.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
se AS (SELECT s.pk, s.individual_pk, {'pk': s.pk, 'system_id': s.system_id, 'category': s.category,
              'experiments': coalesce(list_sort(list({'pk': e.pk, 'system_id': e.system_id, 'method': e.technique.method})
                                        FILTER (e.pk IS NOT NULL)), [])} AS node
       FROM s LEFT JOIN e ON e.sample_pk = s.pk GROUP BY s.pk, s.individual_pk, s.system_id, s.category),
t AS (SELECT individual_pk, list_sort(list(node)) AS samples FROM se GROUP BY individual_pk)
SELECT i.pk, i.system_id, coalesce(t.samples, []) AS samples FROM i LEFT JOIN t ON t.individual_pk = i.pk
