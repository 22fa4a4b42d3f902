"""File trees read as the file tables the jobs take (path, modification_time, length, content).

Image folders and DICOM drop folders on shared storage are listed and read with
Spark's ``binaryFile`` source, recursively, optionally filtered by a file-name
glob, so every job that takes ``png_files`` or ``dicom_files`` also runs on a
folder tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.sources.tables import spread


def read_file_tree(spark: SparkSession, root: str, name_glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as a file-table row.

    ``name_glob`` filters by file name (for example '*.png'); without it, stray
    files are kept, as the image catalog expects.  Paths are plain paths
    without the 'file:' scheme prefix for local files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = reader.load(root)
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    return spread(raw.select(path.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias(
        "modification_time"), F.col("length"), F.col("content")))
