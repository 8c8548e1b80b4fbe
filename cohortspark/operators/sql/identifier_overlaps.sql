-- Pairs of experiments awaiting data whose lab identifiers contain one another.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
i AS (SELECT pk, identifier, lower(translate(identifier, '-. ', '___')) AS norm FROM e
      WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(identifier, '') <> '')
SELECT a.pk AS pk_a, b.pk AS pk_b, a.identifier AS identifier_a, b.identifier AS identifier_b
FROM i a, i b WHERE a.norm <> b.norm AND contains(b.norm, a.norm)
