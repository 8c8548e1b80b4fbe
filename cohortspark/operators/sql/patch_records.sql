-- Raw data lists replaced whole by the latest later patch of each experiment.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ev AS (SELECT DISTINCT ON (seq) * FROM record_events WHERE endpoint = 'experiments' AND field = 'raw_data'),
p AS (SELECT ev.record_pk, arg_max(ev.value, ev.seq) AS v FROM ev JOIN e ON e.pk = ev.record_pk AND ev.ts > e.modified
      GROUP BY ev.record_pk),
n AS (SELECT e.pk, e.raw_data, p.v,
        list_transform(coalesce(e.raw_data, []), lambda r: {'u': r.file_url, 't': r.file_type}) AS old,
        coalesce(list_transform(TRY_CAST(p.v AS JSON)::JSON[], lambda x: {'u': json_extract_string(x, '$.file_url'),
                                                                          't': json_extract_string(x, '$.file_type')}), []) AS new
      FROM e LEFT JOIN p ON p.record_pk = e.pk)
SELECT pk, len(coalesce(raw_data, []))::INTEGER AS n_before,
       CASE WHEN v IS NULL THEN len(coalesce(raw_data, [])) ELSE len(new) END::INTEGER AS n_after,
       v IS NOT NULL AND old <> new AS changed
FROM n
