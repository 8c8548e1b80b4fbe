-- FASTQ read files of each experiment, or one row flagging none.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
f AS (SELECT DISTINCT e.pk, u.r.file_url, u.r.file_type, u.r.hash_value FROM e, unnest(e.raw_data) u(r)
      WHERE u.r.file_type IN ('FASTQ_R1', 'FASTQ_R2'))
SELECT pk AS experiment_pk, file_url, file_type, hash_value AS size, false AS no_data FROM f
UNION ALL
SELECT pk, NULL, NULL, NULL, true FROM e WHERE pk NOT IN (SELECT pk FROM f)
