-- Inputs and linked upstream keys of CALL_SNV requests (applications 6 and 7).
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
req AS (SELECT pk, application_pk, targets[1] AS e, list_distinct(targets) AS t, list_distinct(coalesce("references", [])) AS r
        FROM a WHERE application_pk IN (6, 7) AND len(coalesce(targets, [])) > 0),
dep AS (SELECT p.pk AS application_pk, u.d.input_name, u.d.result_key, u.d.app_pk, u.d.app_name, u.d.app_version,
               u.d.app_assembly, u.d.statuses, u.d.linked
        FROM applications p, unnest(p.dependencies) u(d) WHERE p.pk IN (6, 7)),
allowed AS (SELECT dep.application_pk, x.pk AS cand_app FROM dep JOIN applications x
            ON (dep.app_pk IS NOT NULL AND x.pk = dep.app_pk)
            OR (dep.app_pk IS NULL AND x.name = dep.app_name AND (dep.app_version IS NULL OR dep.app_version = 'latest'
                OR x.version = dep.app_version))
            WHERE dep.app_assembly IS NULL OR x.assembly.name = dep.app_assembly),
c AS (SELECT req.pk AS rpk, x.pk AS cpk FROM req JOIN a x ON list_contains(x.targets, req.e)
      WHERE x.application_pk IN (SELECT cand_app FROM allowed WHERE allowed.application_pk = req.application_pk)
        AND list_has_all(req.t, list_distinct(x.targets))
        AND (len(req.r) = 0 OR list_has_all(req.r, list_distinct(coalesce(x."references", []))))),
pick AS (SELECT req.pk AS rpk, req.application_pk, dep.input_name, dep.result_key, dep.statuses, dep.linked,
                dep.app_version = 'latest' AS latest,
                (SELECT count(*) FROM c WHERE c.rpk = req.pk) AS n, (SELECT max(cpk) FROM c WHERE c.rpk = req.pk) AS up
         FROM req JOIN dep ON dep.application_pk = req.application_pk),
j AS (SELECT pick.*, x.status,
             coalesce(json_valid(x.results) AND json_type(x.results) = 'OBJECT'
                      AND json_exists(x.results, '$."' || pick.result_key || '"'), false) AS has,
             json_extract_string(x.results, '$."' || pick.result_key || '"') AS v
      FROM pick LEFT JOIN a x ON x.pk = pick.up),
err AS (SELECT *, CASE WHEN n = 0 THEN 'none' WHEN NOT coalesce(latest, false) AND n > 1 THEN 'ambiguous'
                       WHEN NOT has THEN 'missing_key' WHEN NOT list_contains(coalesce(statuses, ['SUCCEEDED']), status)
                       THEN 'bad_status' END AS error FROM j),
spec AS (SELECT p.pk AS application_pk, u.i.name, u.i.required, u.i.default_value FROM applications p, unnest(p.inputs) u(i)),
per AS (SELECT req.pk, req.application_pk, (SELECT min(error) FROM err WHERE err.rpk = req.pk) AS dep_error FROM req),
kv AS (SELECT rpk, input_name AS k, v FROM err WHERE error IS NULL
       UNION ALL
       SELECT req.pk, spec.name, json_extract_string(spec.default_value, '$') FROM req JOIN spec ON spec.application_pk = req.application_pk
       WHERE spec.name NOT IN (SELECT input_name FROM err WHERE err.rpk = req.pk AND err.error IS NULL)),
miss AS (SELECT req.pk FROM req JOIN spec ON spec.application_pk = req.application_pk
         WHERE spec.required AND spec.default_value IS NULL
           AND spec.name NOT IN (SELECT input_name FROM err WHERE err.rpk = req.pk AND err.error IS NULL)),
ups AS (SELECT rpk, list_sort(list(DISTINCT up)) AS upstream FROM err WHERE error IS NULL AND linked GROUP BY rpk)
SELECT per.pk AS request_pk,
       CASE WHEN per.dep_error IS NULL AND per.pk NOT IN (SELECT pk FROM miss)
            THEN (SELECT to_json(map_from_entries(list((k, v) ORDER BY k)))::VARCHAR FROM kv WHERE kv.rpk = per.pk) END AS inputs,
       CASE WHEN per.dep_error IS NULL AND per.pk NOT IN (SELECT pk FROM miss) THEN coalesce(ups.upstream, []) END AS upstream,
       coalesce(per.dep_error, CASE WHEN per.pk IN (SELECT pk FROM miss) THEN 'missing_input' END) AS error
FROM per LEFT JOIN ups ON ups.rpk = per.pk
