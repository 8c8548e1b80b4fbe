-- Experiments flattened with sample, individual, technique, platform and projects.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT * FROM individuals QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT e.pk, e.system_id, e.identifier, s.system_id AS sample_system_id, s.category AS sample_category,
       i.system_id AS individual_system_id, i.species, e.technique.method AS method, e.platform.slug AS platform_slug,
       array_to_string(list_transform(list_sort(list_distinct(coalesce(e.project_pks, []))), lambda x: x::VARCHAR), ',') AS projects
FROM e LEFT JOIN s ON s.pk = e.sample_pk LEFT JOIN i ON i.pk = s.individual_pk
