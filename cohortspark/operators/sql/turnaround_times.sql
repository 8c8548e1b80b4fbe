-- First import, first alignment after it and first variant calls after that, for DNA experiments.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT record_pk AS x, min(ts) AS imported FROM record_events
      WHERE endpoint = 'experiments' AND field = 'raw_data' AND json_valid(value) AND json_array_length(value) > 0
      AND record_pk IN (SELECT pk FROM e WHERE technique.category = 'DNA') GROUP BY record_pk),
done AS (SELECT t.x, p.name, ev.ts FROM (SELECT pk, application_pk, unnest(targets) AS x FROM a) t
         JOIN applications p ON p.pk = t.application_pk
         JOIN record_events ev ON ev.record_pk = t.pk AND ev.endpoint = 'analyses' AND ev.field = 'status' AND ev.value = '"SUCCEEDED"'),
al AS (SELECT i.x, i.imported, (SELECT min(ts) FROM done d WHERE d.x = i.x AND d.name = 'ALIGN_DNA' AND d.ts >= i.imported) AS aligned FROM i)
SELECT x AS experiment_pk, imported, aligned,
       (SELECT min(ts) FROM done d WHERE d.x = al.x AND d.name = 'CALL_SNV' AND d.ts >= al.aligned) AS called
FROM al
