-- The upstream alignment each CALL_SNV 1.0.0 request would use.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
req AS (SELECT pk, targets[1] AS e, list_distinct(targets) AS t, list_distinct(coalesce("references", [])) AS r
        FROM a WHERE application_pk = 6 AND len(coalesce(targets, [])) > 0),
c AS (SELECT req.pk AS rpk, x.pk AS cpk FROM req JOIN a x ON list_contains(x.targets, req.e)
      WHERE x.application_pk IN (SELECT pk FROM applications WHERE name = 'ALIGN_DNA' AND assembly.name = 'HGA1')
        AND list_has_all(req.t, list_distinct(x.targets))
        AND (len(req.r) = 0 OR list_has_all(req.r, list_distinct(coalesce(x.references, []))))),
best AS (SELECT req.pk AS rpk, (SELECT max(cpk) FROM c WHERE c.rpk = req.pk) AS up FROM req),
j AS (SELECT best.rpk, best.up, x.status,
             coalesce(json_valid(x.results) AND json_type(x.results) = 'OBJECT' AND json_exists(x.results, '$.bam'), false) AS has,
             CASE WHEN json_valid(x.results) AND json_type(x.results) = 'OBJECT' THEN json_extract_string(x.results, '$.bam') END AS v
      FROM best LEFT JOIN a x ON x.pk = best.up)
SELECT rpk AS request_pk, up AS upstream_pk,
       CASE WHEN up IS NOT NULL AND has AND status = 'SUCCEEDED' THEN v END AS value,
       CASE WHEN up IS NULL THEN 'none' WHEN NOT has THEN 'missing_key' WHEN status IS DISTINCT FROM 'SUCCEEDED'
            THEN 'bad_status' END AS error
FROM j
