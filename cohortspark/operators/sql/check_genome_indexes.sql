-- Genome sequences or index companions missing from disk.
WITH g AS (SELECT * FROM resources WHERE model = 'assemblies' AND data_id = 'genome_fasta'
           QUALIFY row_number() OVER (PARTITION BY owner ORDER BY registered DESC) = 1),
w AS (SELECT g.owner AS assembly, x.suffix, CASE WHEN x.suffix = '' THEN g.url ELSE g.url || '.' || x.suffix END AS path
      FROM g, (VALUES (''), ('fai'), ('amb'), ('ann'), ('bwt'), ('pac'), ('sa'), ('dict')) x(suffix))
SELECT * FROM w WHERE path NOT IN (SELECT path FROM file_inventory WHERE kind = 'file')
