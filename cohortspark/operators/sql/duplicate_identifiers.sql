-- Normalised lab identifiers shared by experiments awaiting data.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1)
SELECT lower(translate(identifier, '-. ', '___')) AS identifier, count(DISTINCT pk) AS n, list_sort(list(DISTINCT pk)) AS pks
FROM e WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(identifier, '') <> ''
GROUP BY 1 HAVING count(DISTINCT pk) >= 2
