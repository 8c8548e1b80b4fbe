"""Raw data type of a file, judged from its path alone."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type by file ending, case-sensitive.
ENDING_TYPES = {
    "bam": "BAM", "cram": "CRAM", "png": "PNG", "jpg": "JPEG", "jpeg": "JPEG", "tiff": "TIFF", "dicom": "DICOM",
    "tsv": "TSV", "csv": "CSV", "txt": "TXT", "pdf": "PDF", "html": "HTML", "md5": "MD5", "yml": "YAML", "yaml": "YAML",
}
# Endings that keep their type when .gz follows.
ZIPPED = ["tsv", "csv", "txt"]
FASTQ_ENDINGS = ["fq", "fastq"]
# Reads in the order they are looked for.
FASTQ_READS = ["R1", "I1", "R2", "I2"]
FASTQ_UNKNOWN = "fastq_unknown"


def classify_path(path: Column, extra_types: list[tuple[str, str]] | None = None) -> Column:
    """struct<file_type, error>: the type of the ending (then of ``extra_types``, pairs
    of regex and type), else a FASTQ read type, else error ``fastq_unknown`` for a FASTQ
    file that names no read, else both null.

    A FASTQ file names its read as one of the parts that underscores and dots separate,
    the first part apart; R1 and R2 may also stand as a final _1 or _2.
    """
    zipped = path.endswith(".gz")
    plain = F.when(zipped, F.left(path, F.length(path) - 3)).otherwise(path)
    ending = F.when(F.contains(plain, F.lit(".")), F.substring_index(plain, ".", -1))
    types = F.create_map(*map(F.lit, chain.from_iterable(ENDING_TYPES.items())))
    file_type = F.when(~zipped | ending.isin(ZIPPED), F.try_element_at(types, ending))
    for regex, name in extra_types or []:
        file_type = F.coalesce(file_type, F.when(path.rlike(regex), F.lit(name)))
    is_fastq = F.coalesce(ending.isin(FASTQ_ENDINGS), F.lit(False))
    stem = F.left(plain, F.length(plain) - F.length(ending) - 1)
    parts = F.split(stem, "[_.]")
    named = F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1)))
    reads = [F.when(F.array_contains(named, read) | (stem.endswith(f"_{read[1]}") if read[0] == "R" else F.lit(False)),
                    F.lit(f"FASTQ_{read}")) for read in FASTQ_READS]
    file_type = F.coalesce(file_type, F.when(is_fastq, F.coalesce(*reads)))
    return F.struct(file_type.alias("file_type"), F.when(file_type.isNull() & is_fastq, F.lit(FASTQ_UNKNOWN)).alias("error"))
