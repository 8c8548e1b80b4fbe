-- Experiments nested with sample, individual and projects.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
pj AS (SELECT e.pk, list_sort(list({'pk': p.pk, 'title': p.title})) AS projects
       FROM e, unnest(list_distinct(e.project_pks)) u(x) JOIN projects p ON p.pk = u.x GROUP BY e.pk)
SELECT e.pk, e.system_id,
       CASE WHEN s.pk IS NOT NULL THEN {'pk': s.pk, 'system_id': s.system_id, 'category': s.category} END AS sample,
       CASE WHEN i.pk IS NOT NULL THEN {'pk': i.pk, 'system_id': i.system_id, 'species': i.species} END AS individual,
       e.technique.method AS technique_method, coalesce(pj.projects, []) AS projects
FROM e LEFT JOIN s ON s.pk = e.sample_pk LEFT JOIN i ON i.pk = s.individual_pk LEFT JOIN pj ON pj.pk = e.pk
