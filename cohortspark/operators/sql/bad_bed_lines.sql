-- BED lines set aside with the first reason.
WITH l AS (SELECT resource_pk, line_no, regexp_replace(line, '\r$', '') AS line FROM interval_lines),
h AS (SELECT * FROM l WHERE NOT (trim(line) = '' OR starts_with(trim(line), 'track') OR starts_with(trim(line), 'browser')
                                 OR starts_with(trim(line), '#'))),
f AS (SELECT *, CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE regexp_split_to_array(trim(line), ' +') END AS f
      FROM h)
SELECT resource_pk, line_no, CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_start'
         WHEN NOT regexp_full_match(f[3], '[0-9]+') THEN 'bad_end' ELSE 'end_before_start' END AS reason
FROM f WHERE len(f) < 3 OR NOT regexp_full_match(f[2], '[0-9]+') OR NOT regexp_full_match(f[3], '[0-9]+')
   OR f[3]::HUGEINT < f[2]::HUGEINT
