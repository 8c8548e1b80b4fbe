-- Sorted first and second reads per experiment with data.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
r AS (SELECT pk,
        list_sort(list_distinct(list_transform(list_filter(raw_data, lambda x: x.file_type = 'FASTQ_R1'), lambda x: x.file_url))) AS r1,
        list_sort(list_distinct(list_transform(list_filter(raw_data, lambda x: x.file_type = 'FASTQ_R2'), lambda x: x.file_url))) AS r2
      FROM e WHERE len(coalesce(raw_data, [])) > 0)
SELECT pk AS experiment_pk, r1, r2, CASE WHEN len(r2) > 0 AND len(r2) <> len(r1) THEN 'unequal_reads' END AS error FROM r
