-- From the last start to the final success or failure of each analysis.
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, record_pk, json_extract_string(value, '$') AS status
            FROM record_events WHERE endpoint = 'analyses' AND field = 'status'),
en AS (SELECT record_pk, arg_max(seq, seq) AS eseq, arg_max(ts, seq) AS ets, arg_max(status, seq) AS est
       FROM ev WHERE status IN ('SUCCEEDED', 'FAILED') GROUP BY record_pk),
st AS (SELECT en.record_pk, max(ev.seq) AS sseq FROM en JOIN ev ON ev.record_pk = en.record_pk
       AND ev.status = 'STARTED' AND ev.seq < en.eseq GROUP BY en.record_pk)
SELECT en.record_pk AS analysis_pk, en.est AS final_status, ev.ts AS started, en.ets AS ended,
       floor((epoch_us(en.ets) - epoch_us(ev.ts)) / 1000000)::BIGINT AS seconds
FROM en JOIN st ON st.record_pk = en.record_pk JOIN ev ON ev.seq = st.sseq
