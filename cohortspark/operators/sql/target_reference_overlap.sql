-- Requests (pair lines and analyses) whose targets are among their references.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT system_id, min(pk) AS pk FROM e GROUP BY system_id),
l AS (SELECT sheet_id, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM pair_sheets),
d AS (SELECT *, list_filter(string_split(t, chr(9)), lambda x: x <> '') AS f FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT d.sheet_id, d.line_no, ti.pk AS tp, ri.pk AS rp FROM d
      JOIN ids ti ON ti.system_id = regexp_replace(d.f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g')
      JOIN ids ri ON ri.system_id = regexp_replace(d.f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') WHERE len(d.f) >= 2)
SELECT 'sheet:' || sheet_id || ':' || line_no AS request_id, tp AS experiment_pk FROM p WHERE tp = rp
UNION
SELECT 'analysis:' || a.pk, x FROM a, unnest(list_distinct(a.targets)) u(x) WHERE list_contains(a."references", x)
