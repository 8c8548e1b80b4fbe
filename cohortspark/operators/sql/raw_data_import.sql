-- Landed files under /lab/ matched to experiments awaiting data, typed and
-- given a destination.
WITH e AS (SELECT * FROM experiments QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified DESC) = 1),
ids AS (SELECT pk, system_id, storage_url, translate(system_id, '-. ', '___') AS norm FROM e
        WHERE len(coalesce(raw_data, [])) = 0 AND len(coalesce(bam_files, [])) = 0 AND coalesce(system_id, '') <> ''),
f AS (SELECT DISTINCT ON (path) path, size, readable, translate(path, '-. ', '___') AS norm FROM file_inventory
      WHERE kind = 'file' AND starts_with(path, '/lab/')),
hits AS (SELECT f.path, f.size, f.readable, ids.pk, ids.system_id, ids.storage_url, instr(f.norm, ids.norm || '_') AS p
         FROM f, ids WHERE instr(f.norm, ids.norm || '_') > 0),
m AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY path ORDER BY p, pk) = 1),
t AS (SELECT m.*, CASE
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
  ELSE 'unknown' END AS ft FROM m),
k AS (SELECT *, regexp_extract(path, '[^/]*$') AS base, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
             lpad(pk::VARCHAR, greatest(4, length(pk::VARCHAR))::INTEGER, '0') AS d
      FROM t WHERE ft IS NOT NULL)
SELECT pk AS experiment_pk, path AS source_path, CASE WHEN ft <> 'unknown' THEN ft END AS file_type, size,
       coalesce(storage_url, '/data/experiments/' || d[length(d) - 3:length(d) - 2] || '/' || d[length(d) - 1:] || '/'
                || pk::VARCHAR) || '/data/' ||
       CASE WHEN starts_with(base, system_id) THEN base ELSE system_id || '_' || md5(dir)[1:8] || '_' || base END
         AS destination,
       coalesce(readable, false) AND ft <> 'unknown' AS ok
FROM k
