-- Upstream alignment candidates of each CALL_SNV 1.0.0 request.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
req AS (SELECT pk, targets[1] AS e, list_distinct(targets) AS t, list_distinct(coalesce("references", [])) AS r
        FROM a WHERE application_pk = 6 AND len(coalesce(targets, [])) > 0)
SELECT req.pk AS request_pk, x.pk AS candidate_pk, x.status AS candidate_status,
       coalesce(json_valid(x.results) AND json_type(x.results) = 'OBJECT' AND json_exists(x.results, '$.bam'), false) AS has_key
FROM req JOIN a x ON list_contains(x.targets, req.e)
WHERE x.application_pk IN (SELECT pk FROM applications WHERE name = 'ALIGN_DNA' AND assembly.name = 'HGA1')
  AND list_has_all(req.t, list_distinct(x.targets))
  AND (len(req.r) = 0 OR list_has_all(req.r, list_distinct(coalesce(x."references", []))))
