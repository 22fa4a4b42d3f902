"""Study-level cleaning: repeats, conflicting keys, ages, labels and classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulmo.functions import ages, labels

KEY = "image_index"


def with_copy_counts(entries: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct rows with ``_copies`` (raw rows equal to it) and ``_versions``.

    ``_versions`` is the number of distinct rows sharing the key.  Exact copies
    are combined map-side first (partial aggregation on all columns), so even a
    row repeated across a third of the table leaves each task as one row.  The
    per-key count is itself partially aggregated and joined back on the key;
    a key with very many distinct rows is then split by the adaptive skew join
    rather than held by one task.
    """
    distinct = entries.groupBy(*entries.columns).agg(F.count(F.lit(1)).alias("_copies"))
    versions = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    return distinct.join(versions, key).select(*entries.columns, "_copies", "_versions")


def resolve_studies(entries: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: exact repeats collapse, keys on several distinct rows leave.

    Keys whose distinct rows disagree are quarantined by ``conflicting_rows``.
    """
    return (with_copy_counts(entries, key).where("_versions = 1")
            .drop("_versions", "_copies"))


def conflicting_rows(entries: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct raw rows of keys that have two or more distinct rows."""
    return (with_copy_counts(entries, key).where("_versions > 1")
            .drop("_versions", "_copies"))


def null_outlier_ages(df: DataFrame, col: str = "patient_age", limit: int = 100) -> DataFrame:
    """Ages above ``limit`` become null; every other column and row is unchanged."""
    return df.withColumn(col, ages.null_above(col, limit))


def filter_age_range(df: DataFrame, col: str = "patient_age", low: int = 18,
                     high: int = 120) -> DataFrame:
    """Rows with age in [low, high); rows with a missing age are kept."""
    return df.where(ages.adult_or_missing(col, low, high))


# Columns the cleaned study table leaves out: image geometry and the export's empty column.
GEOMETRY_COLUMNS = ["width", "height", "spacing_x", "spacing_y"]
EMPTY_COLUMNS = ["unnamed_11"]


def prune_columns(df: DataFrame, extra=()) -> DataFrame:
    """Drops geometry columns, the empty trailing column and any ``extra`` columns
    (such as a target flag once its class column exists); absent names are ignored."""
    return df.drop(*GEOMETRY_COLUMNS, *EMPTY_COLUMNS, *extra)


def class_name(flag: Column) -> Column:
    """'Positive' for 1, 'Negative' for 0, null for null."""
    return F.when(flag == 1, "Positive").when(flag == 0, "Negative")


def add_target(df: DataFrame, labels_col: str = "finding_labels",
               target: str = labels.TARGET) -> DataFrame:
    """Adds ``target`` (0/1, null for null labels) and ``pneumonia_class``."""
    return (df.withColumn("target", labels.target_flag(labels_col, target))
              .withColumn("pneumonia_class", class_name(F.col("target"))))


def class_label(studies: DataFrame) -> DataFrame:
    """Class name and class index of each study from its target flag."""
    flag = labels.target_flag("finding_labels")
    return studies.select(KEY, flag.alias("target"), class_name(flag).alias("pneumonia_class"),
                          flag.alias("class_index"))


def flag_column_name(label: str) -> str:
    return label.lower().replace(" ", "_")


def multi_hot_labels(studies: DataFrame, vocabulary=None, match: str = "token",
                     labels_col: str = "finding_labels") -> DataFrame:
    """One 0/1 column per vocabulary label, in a single projection.

    ``match='token'`` compares whole trimmed tokens; ``match='substring'`` tests
    the raw text, which also flags labels inside longer labels.
    """
    vocab = sorted(vocabulary or labels.VOCABULARY, key=flag_column_name)
    test = labels.has_label if match == "token" else labels.has_label_substring
    flags = [test(v, labels_col).alias(flag_column_name(v)) for v in vocab]
    return studies.select(KEY, labels_col, *flags)
