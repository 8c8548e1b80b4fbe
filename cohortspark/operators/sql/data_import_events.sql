-- Raw data changes that bring a new non-empty file set, in arrival order.
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, ingested, record_pk,
              list_sort(list_distinct(coalesce(list_transform(TRY_CAST(value AS JSON)::JSON[],
                lambda x: {'file_url': json_extract_string(x, '$.file_url'), 'file_type': json_extract_string(x, '$.file_type')}), [])))
                AS files
            FROM record_events WHERE endpoint = 'experiments' AND field = 'raw_data'),
o AS (SELECT *, max(seq) OVER (PARTITION BY record_pk ORDER BY ingested, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS pm FROM ev),
k AS (SELECT * FROM o WHERE (pm IS NULL OR seq > pm) AND len(files) > 0),
l AS (SELECT *, lag(files) OVER (PARTITION BY record_pk ORDER BY ingested, seq) AS prev FROM k)
SELECT record_pk, seq, ts, len(files)::INTEGER AS n_files FROM l WHERE prev IS NULL OR prev <> files
