-- Good BED lines ranked per resource in natural chromosome order.
WITH l AS (SELECT resource_pk, line_no, regexp_replace(line, '\r$', '') AS line FROM interval_lines),
h AS (SELECT * FROM l WHERE NOT (trim(line) = '' OR starts_with(trim(line), 'track') OR starts_with(trim(line), 'browser')
                                 OR starts_with(trim(line), '#'))),
f AS (SELECT *, CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE regexp_split_to_array(trim(line), ' +') END AS f
      FROM h),
g AS (SELECT resource_pk, line_no, line, f[1] AS chrom, f[2]::HUGEINT AS start, f[3]::HUGEINT AS "end",
             CASE WHEN len(f) > 3 THEN array_to_string(f[4:], chr(9)) END AS rest FROM f
      WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
        AND f[3]::HUGEINT >= f[2]::HUGEINT),
k AS (SELECT *, list_transform(regexp_extract_all(chrom, '([0-9]+|[^0-9]+)'), lambda r:
        CASE WHEN regexp_matches(r, '^[0-9]') THEN {'kind': 0, 'width': length(ltrim(r, '0')) + CASE WHEN ltrim(r, '0') = '' THEN 1 ELSE 0 END,
                                                   'text': CASE WHEN ltrim(r, '0') = '' THEN '0' ELSE ltrim(r, '0') END}
             ELSE {'kind': 1, 'width': 0, 'text': r} END) AS nk FROM g)
SELECT resource_pk, row_number() OVER (PARTITION BY resource_pk ORDER BY nk, start, "end", line, line_no) AS ordinal,
       chrom, start::BIGINT AS start, "end"::BIGINT AS "end", rest FROM k
