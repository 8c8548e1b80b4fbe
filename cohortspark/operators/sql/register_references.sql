-- Proposed genome and BED entries, added unless their key is taken.
WITH o AS (SELECT DISTINCT model, owner FROM resources),
g AS (SELECT model, owner, '/data/assemblies/' || owner || '/genome_fasta/' || owner || '.fasta' AS u FROM o WHERE model = 'assemblies'),
p AS (SELECT model, owner, 'genome_fasta' AS data_id, u AS url FROM g UNION ALL
      SELECT model, owner, 'genome_fasta_' || s, u || '.' || s FROM g, (VALUES ('fai'), ('amb'), ('ann'), ('bwt'), ('pac'), ('sa'), ('dict')) x(s)
      UNION ALL
      SELECT model, owner, 'HGA2_' || k || '_bedfile', '/data/techniques/' || lower(owner) || '/HGA2/' || k || '.bed.gz'
      FROM o, (VALUES ('targets'), ('baits')) y(k) WHERE model = 'techniques')
SELECT p.*, CASE WHEN EXISTS (SELECT 1 FROM resources r WHERE r.model = p.model AND r.owner = p.owner AND r.data_id = p.data_id)
                 THEN 'rejected' ELSE 'added' END AS action FROM p
