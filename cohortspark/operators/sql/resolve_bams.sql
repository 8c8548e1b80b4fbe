-- Each experiment's HGA1 alignment, or why there is none.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
u AS (SELECT pk, list_distinct(list_transform(list_filter(coalesce(bam_files, []), lambda b: b.assembly = 'HGA1'),
                                              lambda b: b.url)) AS urls FROM e)
SELECT pk AS experiment_pk, CASE WHEN len(urls) = 1 THEN urls[1] END AS url,
       CASE WHEN len(urls) = 0 THEN 'missing' WHEN len(urls) > 1 THEN 'ambiguous' END AS error FROM u
