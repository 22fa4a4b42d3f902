"""Audits of logged runs: what a run knew of its validation patients, and which labels the runs contradict.

``*_SQL`` constants are DuckDB statements of the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.operators import evaluation as ev
from pulmo.operators import history as hi
from pulmo.plans.cleaning import CLEAN_STUDY_METADATA_SQL, cleaned_studies
from pulmo.plans.common import SQL_STUDIES, studies, study_entries
from pulmo.plans.history import TRAINING_HISTORY_REVIEW_SQL
from pulmo.session import cut_lineage
from pulmo.sources import tables

# Scores and means that differ by less count as equal.
EQUAL = 1e-9


def _trained_on(scores: DataFrame) -> DataFrame:
    """The images that each run trained on, whatever their epoch and score."""
    return scores.where("split = 'train'").select("run_id", "image_index").distinct()


def evaluate_unseen_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of each run and epoch over all validation rows, and over patients that the run never trained on.

    A split by image puts patients on both sides, which flatters a run.  The
    scored rows of unseen patients are written as a table of their own.
    """
    group = ["run_id", "epoch"]
    scores = tables.load(spark, data_dir, "model_scores")
    known = (_trained_on(scores).join(study_entries(spark, data_dir).select("image_index", "patient_id").distinct(), "image_index")
             .select("run_id", "patient_id", F.lit(True).alias("seen")).distinct())
    scored = cut_lineage(ev.scored_rows(scores).where("split = 'val'")
                         .join(studies(spark, data_dir).select("image_index", "patient_id"), "image_index")
                         .join(known, ["run_id", "patient_id"], "left").withColumn("seen", F.coalesce("seen", F.lit(False))))
    # One row per patient first, so that no task holds all patients of a run.
    patients = scored.select(*group, "patient_id", "seen").distinct().where("patient_id is not null").groupBy(*group).agg(
        F.count_if("seen").alias("seen_patients"), F.count_if(~F.col("seen")).alias("unseen_patients"))

    def areas(rows: DataFrame) -> DataFrame:
        counts = cut_lineage(ev.score_counts(rows, group))
        return ev.roc_auc(counts, group).join(ev.average_precision(counts, group), group)

    unseen = areas(cut_lineage(scored.where("not seen"))).select(
        *group, *[F.col(c).alias(f"unseen_{c}") for c in ("positives", "negatives", "auc", "average_precision")])
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return areas(scored).join(patients, group, "left").join(unseen, group, "left").select(
        *group, number("seen_patients"), number("unseen_patients"), "auc", "average_precision",
        number("unseen_positives"), number("unseen_negatives"), "unseen_auc", "unseen_average_precision")


def _sql_areas(rows: str) -> str:
    """Areas per run and epoch of the table ``rows``, by ranks and by precision at each positive."""
    return f"""
SELECT run_id, epoch, P, N,
       CASE WHEN P > 0 AND N > 0 THEN sum(neg * (2 * tp - pos)) / (2.0::DOUBLE * P * N) END AS auc,
       CASE WHEN P > 0 THEN sum(pos * tp / (tp + fp)) / P END AS ap
FROM (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS P, sum(neg) OVER g AS N
      FROM (SELECT run_id, epoch, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
            FROM {rows} GROUP BY ALL)
      WINDOW w AS (PARTITION BY run_id, epoch ORDER BY score DESC), g AS (PARTITION BY run_id, epoch))
GROUP BY run_id, epoch, P, N"""


EVALUATE_UNSEEN_PATIENTS_SQL = SQL_STUDIES + f"""
, s AS (SELECT m.*, patient_id, EXISTS (
            SELECT 1 FROM model_scores t JOIN study_entries e USING (image_index)
            WHERE t.split = 'train' AND t.run_id = m.run_id AND e.patient_id = studies.patient_id) AS seen
        FROM (SELECT DISTINCT * FROM model_scores) m JOIN studies USING (image_index)
        WHERE split = 'val' AND score IS NOT NULL AND NOT isnan(score)),
u AS (SELECT * FROM s WHERE NOT seen),
p AS (SELECT run_id, epoch, count(DISTINCT patient_id) FILTER (WHERE seen) AS seen_patients,
             count(DISTINCT patient_id) FILTER (WHERE NOT seen) AS unseen_patients FROM s GROUP BY ALL),
a AS ({_sql_areas("s")}), b AS ({_sql_areas("u")})
SELECT run_id, epoch, seen_patients, unseen_patients, a.auc, a.ap AS average_precision,
       coalesce(b.P, 0)::BIGINT AS unseen_positives, coalesce(b.N, 0)::BIGINT AS unseen_negatives,
       b.auc AS unseen_auc, b.ap AS unseen_average_precision
FROM a JOIN p USING (run_id, epoch) LEFT JOIN b USING (run_id, epoch)
"""


def suspect_labels(scored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Studies whose target at least one run doubts, from ``scored`` (run_id, image_index, score).

    A run doubts a study without the target that scores as high as its mean
    study with it, and one with the target that scores as low as its mean study
    without.  A run that scored one class only doubts none.
    """
    known = cleaned.where("target is not null").select("image_index", "patient_id", "labels", "target")
    per_study = cut_lineage(scored.groupBy("run_id", "image_index").agg(F.avg("score").alias("score"))
                            .join(known.select("image_index", "target"), "image_index"))
    mean = lambda target: F.avg(F.when(F.col("target") == target, F.col("score")))
    means = per_study.groupBy("run_id").agg(mean(1).alias("with_target"), mean(0).alias("without"))
    high = (F.col("target") == 0) & (F.col("score") > F.col("with_target") - EQUAL)
    low = (F.col("target") == 1) & (F.col("score") < F.col("without") + EQUAL)
    both = F.col("with_target").isNotNull() & F.col("without").isNotNull()
    doubted = per_study.join(means, "run_id").groupBy("image_index").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(both & (high | low)).alias("doubts"), F.avg("score").alias("mean_score"))
    return doubted.where("doubts > 0").join(known, "image_index").select(
        "image_index", "patient_id", "labels", "target", "runs", "doubts", "mean_score")


def find_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies whose text-mined label the best epochs of the trained runs contradict, for a reader; writes the list.

    Only scores from 0 to 1 count, and only of images that the run did not train on.
    """
    scores = tables.load(spark, data_dir, "model_scores")
    best = hi.review(tables.load(spark, data_dir, "epoch_log")).select("run_id", F.col("best_epoch").alias("epoch"))
    scored = (ev.scored_rows(scores).where("split = 'val' and score between 0 and 1").join(best, ["run_id", "epoch"])
              .join(_trained_on(scores), ["run_id", "image_index"], "left_anti"))
    return cut_lineage(suspect_labels(scored, cleaned_studies(studies(spark, data_dir))))


FIND_SUSPECT_LABELS_SQL = f"""
WITH best AS (SELECT run_id, best_epoch AS epoch FROM ({TRAINING_HISTORY_REVIEW_SQL})),
c AS (SELECT image_index, patient_id, labels, target FROM ({CLEAN_STUDY_METADATA_SQL}) WHERE target IS NOT NULL),
s AS (SELECT run_id, image_index, target, avg(score) AS score
      FROM (SELECT DISTINCT * FROM model_scores) m JOIN best USING (run_id, epoch) JOIN c USING (image_index)
      WHERE split = 'val' AND NOT isnan(score) AND score BETWEEN 0 AND 1
        AND NOT EXISTS (SELECT 1 FROM model_scores t
                        WHERE t.split = 'train' AND t.run_id = m.run_id AND t.image_index = m.image_index)
      GROUP BY ALL),
d AS (SELECT *, avg(score) FILTER (WHERE target = 1) OVER r AS m1, avg(score) FILTER (WHERE target = 0) OVER r AS m0
      FROM s WINDOW r AS (PARTITION BY run_id))
SELECT image_index, patient_id, labels, target, count(*) AS runs,
       count(*) FILTER (WHERE m1 IS NOT NULL AND m0 IS NOT NULL
                          AND CASE target WHEN 0 THEN score > m1 - 1e-9 ELSE score < m0 + 1e-9 END) AS doubts,
       avg(score) AS mean_score
FROM d JOIN c USING (image_index, target) GROUP BY ALL HAVING doubts > 0
"""
