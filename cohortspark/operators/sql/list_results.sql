-- The bam result of every ALIGN_DNA analysis, absent told apart from null.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
o AS (SELECT a.*, json_valid(results) AND json_type(results) = 'OBJECT' AS is_obj FROM a
      WHERE application_pk IN (SELECT pk FROM applications WHERE name = 'ALIGN_DNA'))
SELECT pk, application_pk, status, coalesce(is_obj AND json_exists(results, '$.bam'), false) AS present,
       CASE WHEN is_obj THEN json_extract_string(results, '$.bam') END AS value
FROM o
