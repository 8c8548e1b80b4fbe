-- Parsed pair sheet lines.
WITH l AS (SELECT sheet_id, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM pair_sheets),
d AS (SELECT sheet_id, line_no, list_filter(string_split(t, chr(9)), lambda x: x <> '') AS f FROM l
      WHERE t <> '' AND NOT starts_with(t, '#'))
SELECT sheet_id, line_no,
       CASE WHEN len(f) >= 2 THEN regexp_replace(f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') END AS target_id,
       CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') END AS reference_id,
       CASE WHEN len(f) < 2 THEN 'one_column' END AS error
FROM d
