-- Germline caller readiness per experiment, written as plain correlated SQL.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
align_apps AS (SELECT pk FROM applications WHERE name = 'ALIGN_DNA' AND assembly.name = 'HGA1'),
single AS (SELECT a.*, list_distinct(a.targets) AS tset FROM a WHERE len(list_distinct(a.targets)) = 1),
up AS (
  SELECT e.pk AS e_pk,
         (SELECT max(x.pk) FROM single x WHERE x.application_pk IN (SELECT pk FROM align_apps) AND x.tset[1] = e.pk) AS up_pk
  FROM e),
upd AS (
  SELECT up.e_pk, up.up_pk, x.status AS up_status,
         coalesce(json_type(x.results) = 'OBJECT' AND json_exists(x.results, '$.bam'), false) AS has_bam
  FROM up LEFT JOIN a x ON x.pk = up.up_pk),
facts AS (
  SELECT e.pk AS e_pk, upd.up_pk, upd.up_status, upd.has_bam, s.category, e.technique.category AS tcat
  FROM e JOIN upd ON upd.e_pk = e.pk LEFT JOIN s ON s.pk = e.sample_pk),
judged AS (
  SELECT *, CASE WHEN up_pk IS NULL THEN 'no_upstream'
                 WHEN NOT has_bam THEN 'missing_result'
                 WHEN up_status IS DISTINCT FROM 'SUCCEEDED' THEN 'upstream_not_succeeded'
                 WHEN category IS DISTINCT FROM 'NORMAL' THEN 'not_normal'
                 WHEN tcat IS DISTINCT FROM 'DNA' THEN 'not_dna' END AS invalid
  FROM facts),
existing AS (
  SELECT j.e_pk,
         (SELECT min(x.pk) FROM single x WHERE x.application_pk = 13 AND x.tset[1] = j.e_pk
            AND len(coalesce(x.references, [])) = 0 AND list_contains(x.upstream, j.up_pk)) AS ex_pk
  FROM judged j WHERE j.invalid IS NULL)
SELECT j.e_pk AS experiment_pk,
       CASE WHEN j.invalid IS NOT NULL THEN 'invalid'
            WHEN x.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') THEN 'skip'
            ELSE 'run' END AS outcome,
       CASE WHEN j.invalid IS NOT NULL THEN j.invalid
            WHEN x.status IN ('FAILED','FINISHED','STARTED','SUBMITTED','SUCCEEDED','REJECTED') THEN x.status
            WHEN ex.ex_pk IS NOT NULL THEN 'existing' ELSE 'new' END AS reason,
       j.up_pk AS upstream_pk,
       ex.ex_pk AS analysis_pk
FROM judged j LEFT JOIN existing ex ON ex.e_pk = j.e_pk LEFT JOIN a x ON x.pk = ex.ex_pk
