"""Study metadata exports: the full and the sample dialect, as one schema.

The full export stores ages as integers and has an empty trailing column; the
sample export stores ages as text with a unit ('058Y', '013M', '001D').  CSV
exports use bracketed geometry headers in the full dialect; ``read_metadata_csv``
maps either header set onto the canonical names with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.functions import ages
from pulmo.sources.tables import SAMPLE_ENTRIES, STUDY_ENTRIES, check_schema

CANONICAL = ["image_index", "finding_labels", "follow_up", "patient_id", "patient_age",
             "patient_gender", "view_position", "width", "height", "spacing_x", "spacing_y"]

# CSV headers of each dialect, in file order, mapped to canonical names.
FULL_CSV_HEADERS = ["Image Index", "Finding Labels", "Follow-up #", "Patient ID", "Patient Age",
                    "Patient Gender", "View Position", "OriginalImage[Width", "Height]",
                    "OriginalImagePixelSpacing[x", "y]", ""]
SAMPLE_CSV_HEADERS = ["Image Index", "Finding Labels", "Follow-up #", "Patient ID", "Patient Age",
                      "Patient Gender", "View Position", "OriginalImageWidth", "OriginalImageHeight",
                      "OriginalImagePixelSpacing_x", "OriginalImagePixelSpacing_y"]


def canonical_metadata(full: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows of both exports with a ``source`` column and numeric ages.

    Full-export ages are taken as given; sample ages are parsed from text.
    Nothing is trimmed, case-changed, filtered or de-duplicated.
    """
    check_schema(full.schema, STUDY_ENTRIES, "full export")
    check_schema(sample.schema, SAMPLE_ENTRIES, "sample export")
    f = full.select(F.lit("full").alias("source"), *CANONICAL)
    s = sample.select(F.lit("sample").alias("source"),
                      *[ages.parse_age_text("patient_age").alias(c) if c == "patient_age" else c
                        for c in CANONICAL])
    return f.unionByName(s)


def read_metadata_csv(spark: SparkSession, path: str, dialect: str) -> DataFrame:
    """Read a metadata CSV export of either dialect into the stored table schema.

    The header row must match the dialect's headers exactly; columns are then
    renamed to canonical names and typed by an explicit schema.
    """
    headers = FULL_CSV_HEADERS if dialect == "full" else SAMPLE_CSV_HEADERS
    target = STUDY_ENTRIES if dialect == "full" else SAMPLE_ENTRIES
    raw = spark.read.option("header", True).option("enforceSchema", False).schema(
        T.StructType([T.StructField(h, T.StringType()) for h in headers])).csv(path)
    names = [f.name for f in target.fields]
    typed = raw.toDF(*names)
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
