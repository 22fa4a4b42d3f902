"""Inputs shared by the query plans: tables and resolved studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.functions import labels
from pulmo.operators import studies as st
from pulmo.sources import tables

# Reference SQL building blocks (DuckDB dialect) for the queries' own tests.
# TOKENS(x): label text split on '|', trimmed, empty tokens dropped.
SQL_TOKENS = "list_filter(list_transform(string_split({0}, '|'), lambda t: trim(t)), lambda t: t <> '')"
# Studies: distinct rows without image_index values on two or more distinct rows.
SQL_STUDIES = """
WITH d AS (SELECT DISTINCT * FROM study_entries),
studies AS (
  SELECT * FROM d WHERE image_index IN (SELECT image_index FROM d GROUP BY 1 HAVING count(*) = 1)
)
"""


def sql_tokens(col: str = "finding_labels") -> str:
    return SQL_TOKENS.format(col)


def study_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "study_entries")


def sample_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "sample_entries")


def studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct study rows of the full export without conflicting image_index values."""
    return st.resolve_studies(study_entries(spark, data_dir))


def studies_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies with known labels and their 0/1 target flag."""
    return (studies(spark, data_dir).where(F.col("finding_labels").isNotNull())
            .withColumn("target", labels.target_flag()))
