"""Explicit schemas of the collection's tables and validated readers.

Every reader checks the stored schema against the expected one before reading,
so a missing or mistyped column fails the job instead of reading as nulls.
Columns are then read with the explicit schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_META_COMMON = [
    ("image_index", S), ("finding_labels", S), ("follow_up", I), ("patient_id", L),
]
_META_TAIL = [
    ("patient_gender", S), ("view_position", S), ("width", I), ("height", I),
    ("spacing_x", D), ("spacing_y", D),
]

STUDY_ENTRIES = _schema(*_META_COMMON, ("patient_age", I), *_META_TAIL, ("unnamed_11", S))
SAMPLE_ENTRIES = _schema(*_META_COMMON, ("patient_age", S), *_META_TAIL)
FILES = _schema(("path", S), ("modification_time", TS), ("length", L), ("content", T.BinaryType()))
MODEL_SCORES = _schema(("run_id", L), ("epoch", I), ("split", S), ("image_index", S),
                       ("label", I), ("score", D), ("scored_at", TS))
EPOCH_LOG = _schema(("run_id", L), ("epoch", I), ("loss", D), ("val_loss", D),
                    ("binary_accuracy", D), ("val_binary_accuracy", D), ("logged_at", TS))

SCHEMAS = {
    "study_entries": STUDY_ENTRIES,
    "sample_entries": SAMPLE_ENTRIES,
    "png_files": FILES,
    "dicom_files": FILES,
    "model_scores": MODEL_SCORES,
    "epoch_log": EPOCH_LOG,
    "metadata_files": FILES,
}


class SchemaMismatch(ValueError):
    """A stored table lacks an expected column or stores it with another type."""


def check_schema(found: T.StructType, expected: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in expected.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType and not (
                isinstance(f.dataType, T.TimestampNTZType)
                and isinstance(stored[f.name], T.TimestampType)):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry whole files and feed CPU-heavy Python stages.
FILE_TABLES = {"png_files", "dicom_files"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it yields fewer partitions than cores.

    A small file table stored as one row group is read by a single task, which
    would leave decoding on one core.  The partition count of a plain scan is
    known from the file listing; wide scans are returned unchanged, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the collection's tables from a folder of ``<name>.parquet`` files."""
    df = read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
    return spread(df) if name in FILE_TABLES else df
