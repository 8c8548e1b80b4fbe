-- Latest later status, runner and usage changes applied to current analyses.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ev AS (SELECT DISTINCT ON (seq) * FROM record_events WHERE endpoint = 'analyses'
       AND field IN ('status', 'ran_by', 'storage_usage')),
ok AS (SELECT ev.* FROM ev JOIN a ON a.pk = ev.record_pk AND ev.ts > a.modified
       WHERE NOT (json_type(ev.value) = 'VARCHAR' AND json_extract_string(ev.value, '$') = '')),
l AS (SELECT record_pk, field, arg_max(value, seq) AS v FROM ok GROUP BY ALL),
n AS (SELECT a.pk, a.status, a.ran_by, a.storage_usage,
        CASE WHEN ls.v IS NOT NULL THEN CASE WHEN json_type(ls.v) = 'VARCHAR' THEN json_extract_string(ls.v, '$') END
             ELSE a.status END AS ns,
        CASE WHEN lr.v IS NOT NULL THEN CASE WHEN json_type(lr.v) = 'VARCHAR' THEN json_extract_string(lr.v, '$') END
             ELSE a.ran_by END AS nr,
        CASE WHEN lu.v IS NOT NULL THEN CASE WHEN json_type(lu.v) IN ('BIGINT', 'UBIGINT') THEN lu.v::BIGINT END
             ELSE a.storage_usage END AS nu
      FROM a LEFT JOIN l ls ON ls.record_pk = a.pk AND ls.field = 'status'
      LEFT JOIN l lr ON lr.record_pk = a.pk AND lr.field = 'ran_by'
      LEFT JOIN l lu ON lu.record_pk = a.pk AND lu.field = 'storage_usage')
SELECT pk, ns AS status, nr AS ran_by, nu AS storage_usage,
       ns IS DISTINCT FROM status OR nr IS DISTINCT FROM ran_by OR nu IS DISTINCT FROM storage_usage AS changed
FROM n
