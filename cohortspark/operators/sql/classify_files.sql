-- File type of every distinct listed file path.
WITH f AS (SELECT DISTINCT path FROM file_inventory WHERE kind = 'file'),
t AS (SELECT path, CASE
  WHEN regexp_matches(path, '\.bam$') THEN 'BAM' WHEN regexp_matches(path, '\.cram$') THEN 'CRAM'
  WHEN regexp_matches(path, '\.png$') THEN 'PNG' WHEN regexp_matches(path, '\.jpe?g$') THEN 'JPEG'
  WHEN regexp_matches(path, '\.tiff$') THEN 'TIFF' WHEN regexp_matches(path, '\.dicom$') THEN 'DICOM'
  WHEN regexp_matches(path, '\.tsv(\.gz)?$') THEN 'TSV' WHEN regexp_matches(path, '\.csv(\.gz)?$') THEN 'CSV'
  WHEN regexp_matches(path, '\.txt(\.gz)?$') THEN 'TXT' WHEN regexp_matches(path, '\.pdf$') THEN 'PDF'
  WHEN regexp_matches(path, '\.html$') THEN 'HTML' WHEN regexp_matches(path, '\.md5$') THEN 'MD5'
  WHEN regexp_matches(path, '\.ya?ml$') THEN 'YAML'
  WHEN NOT regexp_matches(path, '\.f(ast)?q(\.gz)?$') THEN NULL
  WHEN list_contains(string_split_regex(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '[_.]')[2:], 'R1') OR suffix(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '_1') THEN 'FASTQ_R1'
  WHEN list_contains(string_split_regex(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '[_.]')[2:], 'I1') THEN 'FASTQ_I1'
  WHEN list_contains(string_split_regex(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '[_.]')[2:], 'R2') OR suffix(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '_2') THEN 'FASTQ_R2'
  WHEN list_contains(string_split_regex(regexp_replace(path, '[.](fq|fastq)([.]gz)?$', ''), '[_.]')[2:], 'I2') THEN 'FASTQ_I2'
  END AS file_type FROM f)
SELECT path, file_type,
       CASE WHEN file_type IS NULL AND regexp_matches(path, '\.f(ast)?q(\.gz)?$') THEN 'fastq_unknown' END AS error
FROM t
