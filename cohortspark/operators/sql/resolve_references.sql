-- Genome sequence of each assembly used by an application.
WITH r AS (SELECT * FROM resources WHERE model = 'assemblies' AND data_id = 'genome_fasta'
           QUALIFY row_number() OVER (PARTITION BY owner ORDER BY registered DESC) = 1),
a AS (SELECT DISTINCT assembly.name AS assembly FROM applications WHERE assembly.name IS NOT NULL)
SELECT a.assembly, r.url, CASE WHEN r.url IS NULL THEN 'missing' END AS error FROM a LEFT JOIN r ON r.owner = a.assembly
