-- Bases covered and shared by pairs of capture panels, by comparing merged intervals.
WITH p AS (SELECT pk, data_id[:-17] AS assembly FROM resources WHERE model = 'techniques' AND ends_with(data_id, '_targets_bedfile')
           QUALIFY row_number() OVER (PARTITION BY owner, data_id ORDER BY registered DESC, pk DESC) = 1),
l AS (SELECT resource_pk, regexp_replace(line, '\r$', '') AS line FROM interval_lines WHERE resource_pk IN (SELECT pk FROM p)),
h AS (SELECT * FROM l WHERE NOT (trim(line) = '' OR starts_with(trim(line), 'track') OR starts_with(trim(line), 'browser')
                                 OR starts_with(trim(line), '#'))),
f AS (SELECT *, CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE regexp_split_to_array(trim(line), ' +') END AS f
      FROM h),
g AS (SELECT resource_pk AS pk, regexp_replace(f[1], '^chr', '') AS c, f[2]::HUGEINT AS lo, f[3]::HUGEINT AS hi FROM f
      WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
        AND f[3]::HUGEINT >= f[2]::HUGEINT),
o AS (SELECT pk, CASE c WHEN 'MT' THEN 'M' ELSE c END AS c, lo, hi FROM g),
n AS (SELECT *, lo > coalesce(max(hi) OVER (PARTITION BY pk, c ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS new FROM o),
m AS (SELECT *, sum(new::INT) OVER (PARTITION BY pk, c ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS island FROM n),
u AS (SELECT pk, c, min(lo) AS lo, max(hi) AS hi FROM m GROUP BY pk, c, island),
b AS (SELECT p.pk, p.assembly, coalesce(sum(u.hi - u.lo), 0)::BIGINT AS bases FROM p LEFT JOIN u USING (pk) GROUP BY ALL),
s AS (SELECT x.pk AS a, y.pk AS b, sum(least(x.hi, y.hi) - greatest(x.lo, y.lo))::BIGINT AS shared
      FROM u x JOIN u y ON x.c = y.c AND x.pk < y.pk AND x.lo < y.hi AND y.lo < x.hi GROUP BY ALL)
SELECT x.assembly, x.pk AS panel_a, y.pk AS panel_b, x.bases AS bases_a, y.bases AS bases_b, coalesce(s.shared, 0) AS shared
FROM b x JOIN b y ON x.assembly = y.assembly AND x.pk < y.pk LEFT JOIN s ON s.a = x.pk AND s.b = y.pk
