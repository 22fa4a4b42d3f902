"""Cohort queries: membership, review rows and demographics per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulmo.operators import cohorts as co
from pulmo.plans.common import SQL_STUDIES, sql_tokens, studies

TOK = sql_tokens()

# Reference SQL: one row per (cohort, study) membership of the eight cohorts.
SQL_MEMBERS = SQL_STUDIES + f"""
, members AS (
  SELECT c.cohort, s.* FROM studies s,
    (VALUES ('Pneumonia', false), ('No Finding', false), ('Hernia', false), ('Infiltration', true),
            ('Edema', true), ('Atelectasis', true), ('Effusion', true), ('Consolidation', true)) c(cohort, excl)
  WHERE list_contains({TOK}, c.cohort) AND NOT (c.excl AND list_contains({TOK}, 'Pneumonia'))
)
"""


def cohort_members(spark: SparkSession, data_dir: str, keep=("image_index",)) -> DataFrame:
    return co.select_cohorts(studies(spark, data_dir), keep)


def select_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies assigned to the eight comparison cohorts, one row per membership."""
    return cohort_members(spark, data_dir)


SELECT_COHORTS_SQL = SQL_MEMBERS + "SELECT cohort, image_index FROM members"


def first_rows_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 members of each cohort in image_index order."""
    m = cohort_members(spark, data_dir, ("image_index", "patient_id"))
    return co.first_per_cohort(m, 20).select("cohort", "rank", "image_index", "patient_id")


FIRST_ROWS_PER_COHORT_SQL = SQL_MEMBERS + """
SELECT cohort, rank, image_index, patient_id FROM (
  SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY image_index) AS INTEGER) AS rank,
         image_index, patient_id FROM members) WHERE rank <= 20
"""


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, age summary and gender split of each cohort."""
    m = cohort_members(spark, data_dir, ("image_index", "patient_age", "patient_gender"))
    return co.cohort_demographics(m)


COHORT_DEMOGRAPHICS_SQL = SQL_MEMBERS + """
SELECT cohort, count(*)::BIGINT AS members, count(a)::BIGINT AS known_ages, avg(a) AS mean_age,
       min(a)::INTEGER AS min_age, max(a)::INTEGER AS max_age,
       count(*) FILTER (WHERE patient_gender = 'M')::BIGINT AS male,
       count(*) FILTER (WHERE patient_gender = 'F')::BIGINT AS female
FROM (SELECT *, CASE WHEN patient_age <= 100 THEN patient_age END AS a FROM members) GROUP BY cohort
"""
