-- Succeeded analyses of ALIGN_DNA (any version), CALL_SNV 2.0.0 or application 13.
WITH a AS (SELECT * FROM analyses QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT a.pk, a.application_pk FROM a JOIN applications p ON p.pk = a.application_pk
WHERE a.status = 'SUCCEEDED' AND (p.name = 'ALIGN_DNA' OR (p.name = 'CALL_SNV' AND p.version = '2.0.0') OR p.pk = 13)
