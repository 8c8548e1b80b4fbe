-- Requests of CALL_SNV 1.0.0 from pairs, earlier analyses and the project 1 panel.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT system_id, min(pk) AS pk FROM e GROUP BY system_id),
l AS (SELECT sheet_id, application_pk, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM pair_sheets),
d AS (SELECT *, list_filter(string_split(t, chr(9)), lambda x: x <> '') AS f FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT d.application_pk, ti.pk AS tp, ri.pk AS rp FROM d
      JOIN ids ti ON ti.system_id = regexp_replace(d.f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g')
      JOIN ids ri ON ri.system_id = regexp_replace(d.f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') WHERE len(d.f) >= 2),
dna AS (SELECT e.pk, s.category FROM e LEFT JOIN s ON s.pk = e.sample_pk
        WHERE list_contains(e.project_pks, 1) AND e.technique.category = 'DNA'),
normals AS (SELECT coalesce(list_sort(list(DISTINCT pk) FILTER (category = 'NORMAL')), []) AS refs FROM dna)
SELECT 'pairs' AS source, [tp] AS targets, [rp] AS "references" FROM p WHERE application_pk = 6
UNION ALL
SELECT 'earlier', list_sort(list_distinct(targets)), list_sort(list_distinct(coalesce("references", []))) FROM a
WHERE application_pk = 6
UNION ALL
SELECT 'panel', [dna.pk], normals.refs FROM dna, normals WHERE dna.category = 'TUMOR'
