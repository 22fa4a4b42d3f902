"""Comparison cohorts of studies chosen by label predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulmo.functions import labels

# Cohorts defined by carrying one label.
LABEL_COHORTS = ["Pneumonia", "No Finding", "Hernia"]
# Cohorts defined by carrying one label without the target finding.
WITHOUT_TARGET_COHORTS = ["Infiltration", "Edema", "Atelectasis", "Effusion", "Consolidation"]
COHORTS = LABEL_COHORTS + WITHOUT_TARGET_COHORTS
# Cohorts the nearest-mode rule chooses between, in priority order (target first).
CANDIDATE_COHORTS = ["Pneumonia", "Infiltration", "Edema", "Atelectasis", "Effusion", "Consolidation"]


def cohort_names(labels_col: str = "finding_labels", target: str = labels.TARGET):
    """Array of the cohorts a study belongs to, evaluated in one projection."""
    toks = labels.label_tokens(labels_col)
    has_target = F.array_contains(toks, F.lit(target))
    members = [F.when(F.array_contains(toks, F.lit(c)), F.lit(c)) for c in LABEL_COHORTS]
    members += [F.when(F.array_contains(toks, F.lit(c)) & ~has_target, F.lit(c))
                for c in WITHOUT_TARGET_COHORTS]
    return F.array_compact(F.array(*members))


def select_cohorts(studies: DataFrame, keep=("image_index",)) -> DataFrame:
    """One row per (cohort, study) membership; all cohorts come from one scan."""
    return studies.select(F.explode(cohort_names()).alias("cohort"), *keep)


def first_per_cohort(members: DataFrame, n: int = 20, order_col: str = "image_index") -> DataFrame:
    """The first ``n`` members of each cohort by ``order_col``, with their rank.

    Spark plans the rank filter as a per-group limit before the shuffle, so a
    large cohort sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("cohort").orderBy(order_col)
    return members.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def cohort_demographics(members: DataFrame) -> DataFrame:
    """Per cohort: members, known ages (above 100 counts as unknown), age summary, gender split."""
    age = F.when(F.col("patient_age") <= 100, F.col("patient_age"))
    return members.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(age).alias("known_ages"),
        F.avg(age).alias("mean_age"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.count_if(F.col("patient_gender") == "M").alias("male"),
        F.count_if(F.col("patient_gender") == "F").alias("female"))
