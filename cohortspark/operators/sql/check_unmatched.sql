-- First rule of unmatched calling that each resolved pair line breaks.
WITH pairs AS (
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT system_id, min(pk) AS pk FROM e GROUP BY system_id),
l AS (SELECT sheet_id, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM pair_sheets),
d AS (SELECT sheet_id, line_no, list_filter(string_split(t, chr(9)), lambda x: x <> '') AS f FROM l
      WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT sheet_id, line_no,
        CASE WHEN len(f) >= 2 THEN regexp_replace(f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') END AS tid,
        CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') END AS rid,
        len(f) < 2 AS one FROM d)
SELECT p.sheet_id, p.line_no, t.pk AS target_pk, r.pk AS reference_pk,
       CASE WHEN one THEN 'one_column' WHEN t.pk IS NULL THEN 'missing_target'
            WHEN r.pk IS NULL THEN 'missing_reference' END AS error
FROM p LEFT JOIN ids t ON t.system_id = p.tid LEFT JOIN ids r ON r.system_id = p.rid
),
x AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
s AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
m AS (SELECT x.pk, s.individual_pk, s.source FROM x JOIN s ON s.pk = x.sample_pk)
SELECT sheet_id, line_no,
       CASE WHEN (t.individual_pk <> r.individual_pk) IS NOT TRUE THEN 'individuals'
            WHEN (r.source = 'BLOOD') IS NOT TRUE THEN 'source' END AS rule
FROM pairs LEFT JOIN m t ON t.pk = target_pk LEFT JOIN m r ON r.pk = reference_pk WHERE error IS NULL
