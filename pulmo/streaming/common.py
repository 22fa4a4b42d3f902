"""Shared pieces of the streaming jobs: sources over arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def arriving_files(spark: SparkSession, source_dir: str, schema: T.StructType, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``source_dir`` that match ``pattern``.

    ``source_dir`` is a folder or a single file.  A batch takes all files that
    have arrived, or ``max_files_per_trigger`` of them where that is given.

    Each file is read once; the set of files seen is kept in the query's
    checkpoint, so a restart continues with the files not yet processed.
    """
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may also name a single file.
    path = source_dir.rstrip("/")
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_completion(query) -> None:
    """Waits for an available-now query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
