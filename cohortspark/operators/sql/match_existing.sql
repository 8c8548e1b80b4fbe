-- Resolved pair lines answered by an existing analysis, or missing.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT system_id, min(pk) AS pk FROM e GROUP BY system_id),
l AS (SELECT sheet_id, application_pk, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM pair_sheets),
d AS (SELECT *, list_filter(string_split(t, chr(9)), lambda x: x <> '') AS f FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT d.sheet_id, d.line_no, d.application_pk, ti.pk AS tp, ri.pk AS rp FROM d
      JOIN ids ti ON ti.system_id = regexp_replace(d.f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g')
      JOIN ids ri ON ri.system_id = regexp_replace(d.f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') WHERE len(d.f) >= 2),
dep AS (SELECT pk AS application_pk, dependencies[1] AS d FROM applications WHERE len(dependencies) > 0 AND dependencies[1].linked),
allowed AS (SELECT dep.application_pk, x.pk AS cand_app FROM dep JOIN applications x
            ON (dep.d.app_pk IS NOT NULL AND x.pk = dep.d.app_pk)
            OR (dep.d.app_pk IS NULL AND x.name = dep.d.app_name AND (dep.d.app_version IS NULL OR dep.d.app_version = 'latest'
                OR x.version = dep.d.app_version))
            WHERE dep.d.app_assembly IS NULL OR x.assembly.name = dep.d.app_assembly),
c AS (SELECT p.sheet_id, p.line_no, x.pk AS cpk FROM p JOIN a x ON list_contains(x.targets, p.tp)
      WHERE x.application_pk IN (SELECT cand_app FROM allowed WHERE allowed.application_pk = p.application_pk)
        AND list_has_all([p.tp], list_distinct(x.targets)) AND list_has_all([p.rp], list_distinct(coalesce(x."references", [])))),
pk AS (SELECT p.*, dep.d, (SELECT count(*) FROM c WHERE c.sheet_id = p.sheet_id AND c.line_no = p.line_no) AS n,
              (SELECT max(cpk) FROM c WHERE c.sheet_id = p.sheet_id AND c.line_no = p.line_no) AS up
       FROM p LEFT JOIN dep ON dep.application_pk = p.application_pk),
ok AS (SELECT pk.* FROM pk LEFT JOIN a x ON x.pk = pk.up
       WHERE pk.d IS NULL OR (pk.n > 0 AND (pk.d.app_version = 'latest' OR pk.n = 1)
         AND json_valid(x.results) AND json_type(x.results) = 'OBJECT' AND json_exists(x.results, '$."' || pk.d.result_key || '"')
         AND list_contains(coalesce(pk.d.statuses, ['SUCCEEDED']), x.status)))
SELECT ok.sheet_id, ok.line_no,
       (SELECT min(x.pk) FROM a x WHERE x.application_pk = ok.application_pk AND list_sort(list_distinct(x.targets)) = [ok.tp]
          AND list_sort(list_distinct(coalesce(x."references", []))) = [ok.rp]
          AND (ok.d IS NULL OR list_contains(x.upstream, ok.up))) AS analysis_pk
FROM ok
