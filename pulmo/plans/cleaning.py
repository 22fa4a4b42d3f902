"""Whole metadata cleaning jobs that write the cleaned study tables.

Each job resolves repeats (exact copies collapse, keys on several distinct rows
are quarantined with their raw rows), cleans ages and labels, and writes the
cleaned table, the quarantine and a count report under one output folder.
Each run writes a complete new version beside the earlier ones and then
publishes it in one small commit.  ``published`` reads the version published
last, so a rerun replaces what readers see, and a run that stops early changes
nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo import versions
from pulmo.functions import ages, labels
from pulmo.operators import studies as st
from pulmo.plans.common import SQL_STUDIES, sample_entries, sql_tokens, study_entries
from pulmo.plans.metadata import SQL_PARSE_AGE
from pulmo.session import job_dir

TOK = sql_tokens()


def cleaned_studies(studies: DataFrame) -> DataFrame:
    """Cleaned rows of the resolved studies of the full export (no writing)."""
    s = st.prune_columns(studies)
    tgt = F.when(F.col("labels").isNotNull(), F.array_contains("labels", labels.TARGET).cast("int"))
    return (s.withColumn("labels", labels.label_set())
            .withColumn("target", tgt)
            .select("image_index", "patient_id", "follow_up",
                    ages.null_above("patient_age").alias("patient_age"),
                    "patient_gender", "view_position", "labels", "target",
                    st.class_name(F.col("target")).alias("pneumonia_class")))


def cleaned_samples(studies: DataFrame) -> DataFrame:
    """Cleaned rows of the resolved studies of the sample export (no writing)."""
    tgt = F.when(F.col("labels").isNotNull(), F.array_contains("labels", labels.TARGET).cast("int"))
    return (studies.withColumn("labels", labels.label_set()).withColumn("target", tgt)
            .select("image_index", "patient_id", "follow_up", F.col("patient_age").alias("age_text"),
                    ages.null_above(ages.parse_age_text("patient_age")).alias("patient_age"),
                    "patient_gender", "view_position", "labels", "target"))


def _write_version(entries: DataFrame, clean, out_dir: str, extra_counts=()) -> DataFrame:
    """Writes studies/, quarantine/ and report/ of a new version from one resolved table and publishes it."""
    spark = entries.sparkSession
    version, folder = versions.new_version(out_dir)
    st.with_copy_counts(entries).write.parquet(f"{folder}/resolved")
    rows = spark.read.parquet(f"{folder}/resolved")
    rows.where("_versions > 1").drop("_versions").write.parquet(f"{folder}/quarantine")
    # Counts cover raw rows.
    rows.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("exact_repeats_removed"),
             F.count_distinct(F.when(F.col("_versions") > 1, F.col("image_index"))).alias("keys_quarantined"),
             *extra_counts).write.parquet(f"{folder}/report")
    clean(rows.where("_versions = 1").drop("_versions", "_copies")).write.parquet(f"{folder}/studies")
    versions.publish(spark, out_dir, version)
    return spark.read.parquet(f"{folder}/studies")


def published(spark: SparkSession, out_dir: str, table: str = "studies") -> DataFrame:
    """``table`` (studies, quarantine or report) of the version published last in ``out_dir``."""
    return spark.read.parquet(f"{versions.latest(spark, out_dir)}/{table}")


def run_clean_study_metadata(entries: DataFrame, out_dir: str) -> DataFrame:
    """Publishes a new version of the cleaned full export in ``out_dir``; returns its studies."""
    return _write_version(entries, cleaned_studies, out_dir)


def run_clean_sample_metadata(entries: DataFrame, out_dir: str) -> DataFrame:
    """Like the study job for the sample export; the report also counts unparsable ages."""
    text = F.col("patient_age")
    unparsed = text.isNotNull() & ages.parse_age_text(text).isNull()
    extra = [F.sum(F.when(unparsed, F.col("_copies")).otherwise(0)).alias("ages_unparsed"),
             F.sum(F.when(text.isNull(), F.col("_copies")).otherwise(0)).alias("ages_missing")]
    return _write_version(entries, cleaned_samples, out_dir, extra)


def clean_study_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned study table of the full export, published in ``out_dir`` or a new job folder."""
    return run_clean_study_metadata(study_entries(spark, data_dir), out_dir or job_dir(spark, "clean_study_metadata"))


def clean_sample_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned sample table, published in ``out_dir`` or a new job folder."""
    return run_clean_sample_metadata(sample_entries(spark, data_dir), out_dir or job_dir(spark, "clean_sample_metadata"))


CLEAN_STUDY_METADATA_SQL = SQL_STUDIES + f"""
, t AS (SELECT *, list_sort(list_distinct({TOK})) AS lset FROM studies)
SELECT image_index, patient_id, follow_up, CASE WHEN patient_age <= 100 THEN patient_age END AS patient_age,
       patient_gender, view_position, lset AS labels,
       list_contains(lset, 'Pneumonia')::INTEGER AS target,
       CASE WHEN lset IS NULL THEN NULL WHEN list_contains(lset, 'Pneumonia') THEN 'Positive'
            ELSE 'Negative' END AS pneumonia_class
FROM t
"""

CLEAN_SAMPLE_METADATA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sample_entries),
s AS (SELECT * FROM d WHERE image_index IN (SELECT image_index FROM d GROUP BY 1 HAVING count(*) = 1)),
t AS (SELECT *, list_sort(list_distinct({TOK})) AS lset, {SQL_PARSE_AGE} AS years FROM s)
SELECT image_index, patient_id, follow_up, patient_age AS age_text,
       CASE WHEN years <= 100 THEN years END AS patient_age, patient_gender, view_position,
       lset AS labels, list_contains(lset, 'Pneumonia')::INTEGER AS target
FROM t
"""
