-- FINISHED analyses promoted, held or failed by their declared result keys.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
d AS (SELECT pk AS application_pk, unnest(results, recursive := true) FROM applications),
f AS (SELECT a.*, CASE WHEN project_pk IS NOT NULL THEN 'project' WHEN individual_pk IS NOT NULL THEN 'individual'
                       ELSE 'analysis' END AS level,
             coalesce(json_valid(results) AND json_type(results) = 'OBJECT', false) AS is_obj
      FROM a WHERE status = 'FINISHED'),
miss AS (SELECT f.pk, string_agg(d.result_key, ',' ORDER BY d.result_key) AS mk
         FROM f JOIN d ON d.application_pk = f.application_pk AND d.level = f.level
         WHERE NOT (f.is_obj AND json_exists(f.results, '$."' || d.result_key || '"')) GROUP BY f.pk)
SELECT f.pk,
       CASE WHEN list_contains(f.tags, 'PROCESSING FINISHED') THEN 'held' WHEN miss.mk IS NULL THEN 'SUCCEEDED'
            ELSE 'FAILED' END AS outcome,
       CASE WHEN list_contains(f.tags, 'PROCESSING FINISHED') THEN NULL ELSE coalesce(miss.mk, '') END AS missing_keys
FROM f LEFT JOIN miss ON miss.pk = f.pk
