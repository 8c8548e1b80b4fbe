-- Browse links from projects and targets to experiments and succeeded analyses.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
al AS (SELECT a.*, replace(lower(p.name || '__' || p.version || '__' || a.pk), ' ', '_') AS label FROM a
       JOIN applications p ON p.pk = a.application_pk WHERE a.status = 'SUCCEEDED' AND a.storage_url IS NOT NULL),
links AS (
  SELECT pr.storage_url || '/experiments/' || e.system_id AS link_path, e.storage_url AS target_path, 'experiment' AS kind
  FROM e, unnest(list_distinct(e.project_pks)) u(p) JOIN projects pr ON pr.pk = u.p
  WHERE e.storage_url IS NOT NULL AND pr.storage_url IS NOT NULL
  UNION ALL
  SELECT t.storage_url || '/analyses/' || al.label, al.storage_url, 'target'
  FROM al, unnest(list_distinct(al.targets)) u(x) JOIN e t ON t.pk = u.x WHERE t.storage_url IS NOT NULL
  UNION ALL
  SELECT pr.storage_url || '/analyses/' || al.label, al.storage_url, 'project' FROM al JOIN projects pr ON pr.pk = al.project_pk
  WHERE pr.storage_url IS NOT NULL)
SELECT link_path, arg_min(target_path, (target_path, kind)) AS target_path, arg_min(kind, (target_path, kind)) AS kind
FROM links GROUP BY link_path
