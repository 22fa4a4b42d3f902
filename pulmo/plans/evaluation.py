"""Evaluation queries over logged classifier scores (``model_scores``).

Groups are (run_id, epoch, split).  Scored rows are the distinct rows with a
usable score.  ``*_SQL`` constants are DuckDB statements of the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.functions import labels
from pulmo.operators import evaluation as ev
from pulmo.operators import history as hi
from pulmo.operators import profiling
from pulmo.plans.common import SQL_STUDIES, sql_tokens, studies
from pulmo.plans.history import TRAINING_HISTORY_REVIEW_SQL
from pulmo.session import cut_lineage, job_dir
from pulmo.sources import tables

G = ev.GROUP

# Reference SQL: scored rows and the shared per-score cumulative table.
SQL_COUNTS = """
WITH sr AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT run_id, epoch, split, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM sr GROUP BY ALL),
cc AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS P, sum(neg) OVER g AS N
       FROM c WINDOW w AS (PARTITION BY run_id, epoch, split ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     g AS (PARTITION BY run_id, epoch, split)),
f1t AS (SELECT run_id, epoch, split, score AS threshold, tp / (tp + fp) AS precision,
               CASE WHEN P <> 0 THEN tp / P END AS recall,
               CASE WHEN P = 0 THEN NULL WHEN tp = 0 THEN 0.0::DOUBLE
                    ELSE 2.0::DOUBLE * tp / (tp + fp + P) END AS f1 FROM cc)
"""


def _scores(spark, data_dir):
    return tables.load(spark, data_dir, "model_scores")


def _scored(spark, data_dir):
    return ev.scored_rows(_scores(spark, data_dir))


def _counts(spark, data_dir):
    return ev.score_counts(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and TPR at every distinct score of each run, epoch and split, from (0, 0)."""
    return ev.roc_curve(_counts(spark, data_dir))


ROC_CURVE_SQL = SQL_COUNTS + """
SELECT run_id, epoch, split, score AS threshold, CASE WHEN N <> 0 THEN fp / N END AS fpr,
       CASE WHEN P <> 0 THEN tp / P END AS tpr FROM cc
UNION ALL
SELECT DISTINCT run_id, epoch, split, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM cc
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each group, ties counting one half."""
    return ev.roc_auc(_counts(spark, data_dir))


ROC_AUC_SQL = SQL_COUNTS + """
SELECT run_id, epoch, split, P::BIGINT AS positives, N::BIGINT AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN sum(neg * (2 * tp - pos))::DOUBLE / (2.0::DOUBLE * P * N) END AS auc
FROM cc GROUP BY run_id, epoch, split, P, N
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, with the recall-zero end row."""
    return ev.pr_curve(_counts(spark, data_dir))


PR_CURVE_SQL = SQL_COUNTS + """
SELECT run_id, epoch, split, threshold, precision, recall FROM f1t
UNION ALL
SELECT DISTINCT run_id, epoch, split, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM cc
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of each group."""
    return ev.average_precision(_counts(spark, data_dir))


AVERAGE_PRECISION_SQL = SQL_COUNTS + """
SELECT run_id, epoch, split, CASE WHEN P <> 0 THEN sum(pos * tp / (tp + fp)) / P END AS average_precision
FROM cc GROUP BY run_id, epoch, split, P
"""


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score of each group."""
    return ev.f1_by_threshold(_counts(spark, data_dir))


F1_BY_THRESHOLD_SQL = SQL_COUNTS + "SELECT * FROM f1t"


def operating_point(spark: SparkSession, data_dir: str, t: float = 0.35) -> DataFrame:
    """Precision, recall and F1 at the threshold nearest ``t`` (lower wins ties)."""
    return ev.operating_point(ev.f1_by_threshold(_counts(spark, data_dir)), t)


OPERATING_POINT_SQL = SQL_COUNTS + """
SELECT run_id, epoch, split, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split
                               ORDER BY abs(threshold::VARCHAR::DECIMAL(38,18) - 0.35), threshold) AS r FROM f1t)
WHERE r = 1
"""


def outcome_tags(spark: SparkSession, data_dir: str, t: float = 0.35) -> DataFrame:
    """Each scored row with its predicted class at ``t`` and its TP/FP/TN/FN tag."""
    return ev.outcome_tags(_scored(spark, data_dir), t).select(
        *G, "image_index", "label", "score", "predicted", "outcome")


_SQL_TAGS = """
WITH sr AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT run_id, epoch, split, image_index, label, score, (score > 0.35::DOUBLE)::INTEGER AS predicted FROM sr),
tags AS (SELECT *, CASE WHEN label = 1 AND predicted = 1 THEN 'TP' WHEN label = 0 AND predicted = 1 THEN 'FP'
                        WHEN label = 0 AND predicted = 0 THEN 'TN' WHEN label = 1 AND predicted = 0 THEN 'FN'
                   END AS outcome FROM t)
"""
OUTCOME_TAGS_SQL = _SQL_TAGS + "SELECT * FROM tags"


def confusion_counts(spark: SparkSession, data_dir: str, t: float = 0.35) -> DataFrame:
    """The confusion matrix at ``t`` for each group, all four cells present."""
    return ev.confusion_counts(ev.outcome_tags(_scored(spark, data_dir), t))


CONFUSION_COUNTS_SQL = _SQL_TAGS + """
SELECT g.run_id, g.epoch, g.split, o.outcome, count(tags.outcome)::BIGINT AS n
FROM (SELECT DISTINCT run_id, epoch, split FROM tags) g
CROSS JOIN (VALUES ('TP'), ('FP'), ('TN'), ('FN')) o(outcome)
LEFT JOIN tags ON tags.run_id = g.run_id AND tags.epoch = g.epoch AND tags.split = g.split
              AND tags.outcome = o.outcome
GROUP BY ALL
"""


def threshold_decision(spark: SparkSession, data_dir: str, t: float = 0.32) -> DataFrame:
    """Decision at the device threshold for every logged row; no decision without a score."""
    s = _scores(spark, data_dir)
    return s.select(*G, "image_index", "score", ev.decision(F.col("score"), t).alias("decision"))


THRESHOLD_DECISION_SQL = """
SELECT run_id, epoch, split, image_index, score,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0.32::DOUBLE THEN 1 ELSE 0 END AS decision
FROM model_scores
"""


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and accuracy at 0.5 per group, from the logged scores."""
    return ev.epoch_metrics(_scored(spark, data_dir))


EPOCH_METRICS_SQL = """
WITH sr AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT *, least(greatest(score, 1e-7::DOUBLE), 1 - 1e-7::DOUBLE) AS q FROM sr)
SELECT run_id, epoch, split, count(*)::BIGINT AS rows,
       avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS loss,
       avg(((CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label)::INTEGER::DOUBLE) AS accuracy
FROM p GROUP BY ALL
"""


def auc_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and split, the epoch with the best AUC and the AUC of the last epoch."""
    auc = ev.roc_auc(_counts(spark, data_dir))
    top = F.max(F.struct(F.col("auc"), (-F.col("epoch")).alias("_neg"))).alias("_m")
    best = (auc.where(F.col("auc").isNotNull()).groupBy("run_id", "split").agg(top)
            .select("run_id", "split", (-F.col("_m._neg")).cast("int").alias("best_epoch"),
                    F.col("_m.auc").alias("best_auc")))
    last = _scores(spark, data_dir).groupBy("run_id", "split").agg(F.max("epoch").alias("last_epoch"))
    last_auc = auc.select("run_id", "split", F.col("epoch").alias("last_epoch"), F.col("auc").alias("last_auc"))
    return (best.join(last, ["run_id", "split"]).join(last_auc, ["run_id", "split", "last_epoch"], "left")
            .select("run_id", "split", "best_epoch", "best_auc", "last_epoch", "last_auc"))


AUC_BY_EPOCH_SQL = SQL_COUNTS + """
, auc AS (SELECT run_id, epoch, split,
                 CASE WHEN P > 0 AND N > 0 THEN sum(neg * (2 * tp - pos))::DOUBLE / (2.0::DOUBLE * P * N) END AS auc
          FROM cc GROUP BY run_id, epoch, split, P, N),
best AS (SELECT run_id, split, epoch AS best_epoch, auc AS best_auc FROM (
           SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY auc DESC, epoch) AS r
           FROM auc WHERE auc IS NOT NULL) WHERE r = 1),
last AS (SELECT run_id, split, max(epoch) AS last_epoch FROM model_scores GROUP BY ALL)
SELECT best.run_id, best.split, best_epoch, best_auc, last.last_epoch, auc.auc AS last_auc
FROM best JOIN last USING (run_id, split)
LEFT JOIN auc ON auc.run_id = best.run_id AND auc.split = best.split AND auc.epoch = last.last_epoch
"""


def run_evaluate_classifier(scores: DataFrame, out_dir: str, t: float = 0.35) -> DataFrame:
    """Writes metrics/, roc/ and pr/ under ``out_dir``; returns the written metrics.

    The per-score table is checkpointed once (written as part of the curves'
    lineage cut) so the three outputs do not recompute the scan and shuffles.
    """
    spark = scores.sparkSession
    counts = ev.score_counts(ev.scored_rows(scores))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/score_counts")
    counts = spark.read.parquet(f"{out_dir}/score_counts")
    f1 = ev.f1_by_threshold(counts)
    op = ev.operating_point(f1, t).select(
        *G, F.col("precision").alias("precision_035"), F.col("recall").alias("recall_035"),
        F.col("f1").alias("f1_035"))
    metrics = (ev.roc_auc(counts).join(ev.average_precision(counts), G).join(ev.best_f1(f1), G).join(op, G)
               .select(*G, "positives", "negatives", "auc", "average_precision", "best_f1", "best_threshold",
                       "precision_035", "recall_035", "f1_035"))
    ev.roc_curve(counts).write.mode("errorifexists").parquet(f"{out_dir}/roc")
    ev.pr_curve(counts).write.mode("errorifexists").parquet(f"{out_dir}/pr")
    metrics.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def evaluate_classifier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole evaluation job: metrics per group, with ROC and PR curve tables written."""
    return run_evaluate_classifier(_scores(spark, data_dir), job_dir(spark, "evaluate_classifier_run"))


EVALUATE_CLASSIFIER_RUN_SQL = SQL_COUNTS + """
, auc AS (SELECT run_id, epoch, split, P::BIGINT AS positives, N::BIGINT AS negatives,
                 CASE WHEN P > 0 AND N > 0 THEN sum(neg * (2 * tp - pos))::DOUBLE / (2.0::DOUBLE * P * N) END AS auc,
                 CASE WHEN P <> 0 THEN sum(pos * tp / (tp + fp)) / P END AS average_precision
          FROM cc GROUP BY run_id, epoch, split, P, N),
bf AS (SELECT run_id, epoch, split, f1 AS best_f1, CASE WHEN f1 IS NOT NULL THEN threshold END AS best_threshold
       FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY f1 DESC NULLS LAST, threshold) AS r
             FROM f1t) WHERE r = 1),
op AS (SELECT run_id, epoch, split, precision AS precision_035, recall AS recall_035, f1 AS f1_035 FROM (
         SELECT *, row_number() OVER (PARTITION BY run_id, epoch, split
                                      ORDER BY abs(threshold::VARCHAR::DECIMAL(38,18) - 0.35), threshold) AS r FROM f1t)
       WHERE r = 1)
SELECT run_id, epoch, split, positives, negatives, auc, average_precision, best_f1, best_threshold,
       precision_035, recall_035, f1_035
FROM auc JOIN bf USING (run_id, epoch, split) JOIN op USING (run_id, epoch, split)
"""


def score_distribution_by_class(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Fixed-width histogram of scores over [0, 1] per run, epoch, split and label.

    Bin k covers [(k - 1) / bins, k / bins); the last bin also holds 1.0 and
    scores outside [0, 1] go to the nearest end bin.  Empty bins are included
    for every (group, label) present.  Partial aggregation makes each task send
    at most groups x labels x bins rows.
    """
    sr = _scored(spark, data_dir)
    b = F.least(F.greatest(F.floor(F.col("score") * bins) + 1, F.lit(1)), F.lit(bins)).cast("int")
    counts = sr.groupBy(*G, "label", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = sr.select(*G, "label").distinct().select(*G, "label", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*G, "label", "bin"], "left")
            .select(*G, "label", "bin", ((F.col("bin") - 1) / bins).alias("lower"), (F.col("bin") / bins).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


SCORE_DISTRIBUTION_BY_CLASS_SQL = """
WITH sr AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT run_id, epoch, split, label, least(greatest(floor(score * 20) + 1, 1), 20)::INTEGER AS bin,
             count(*) AS n FROM sr GROUP BY ALL),
grid AS (SELECT DISTINCT run_id, epoch, split, label FROM sr),
g AS (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM grid)
SELECT g.run_id, g.epoch, g.split, g.label, g.bin, (g.bin - 1) / 20 AS lower, g.bin / 20 AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c ON g.run_id = c.run_id AND g.epoch = c.epoch AND g.split = c.split AND g.label = c.label
                  AND g.bin = c.bin
"""


def evaluate_by_subgroup(spark: SparkSession, data_dir: str, t: float = 0.35) -> DataFrame:
    """How well each run separates and decides within genders, views, age groups and findings; writes the table."""
    age = F.when(F.col("patient_age") < 18, "minor").when(F.col("patient_age") <= 100, "adult")
    pair = lambda attribute, value: F.struct(F.lit(attribute).alias("attribute"), value.alias("value"))
    findings = F.transform(F.coalesce(F.array_distinct(labels.label_tokens()), F.array().cast("array<string>")),
                           lambda token: pair("finding", token))
    groups = F.concat(F.array(pair("patient_gender", F.col("patient_gender")), pair("view_position", F.col("view_position")),
                              pair("age_group", age)), findings)
    members = studies(spark, data_dir).select("image_index", F.inline(groups)).where("value is not null")
    by = G + ["attribute", "value"]
    counts = cut_lineage(ev.score_counts(_scored(spark, data_dir).join(members, "image_index"), by))
    above = F.col("score") > t
    rates = counts.groupBy(*by).agg(
        (F.sum(F.when(above, F.col("pos")).otherwise(0)) / F.nullif(F.first("P"), F.lit(0))).alias("sensitivity"),
        (F.sum(F.when(above, 0).otherwise(F.col("neg"))) / F.nullif(F.first("N"), F.lit(0))).alias("specificity"))
    return cut_lineage(ev.roc_auc(counts, by).join(rates, by).select(
        *by, "positives", "negatives", "auc", "sensitivity", "specificity"))


EVALUATE_BY_SUBGROUP_SQL = SQL_STUDIES + f"""
, sr AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT image_index, 'patient_gender' AS attribute, patient_gender AS value FROM studies
      UNION ALL SELECT image_index, 'view_position', view_position FROM studies
      UNION ALL SELECT image_index, 'age_group', CASE WHEN patient_age < 18 THEN 'minor' WHEN patient_age <= 100 THEN 'adult' END
                FROM studies
      UNION ALL SELECT image_index, 'finding', unnest(list_distinct({sql_tokens()})) FROM studies),
r AS (SELECT run_id, epoch, split, attribute, value, label, score FROM sr JOIN g USING (image_index) WHERE value IS NOT NULL),
k AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, epoch, split, attribute, value, score) - 1) / 2 AS place
      FROM r WINDOW w AS (PARTITION BY run_id, epoch, split, attribute, value ORDER BY score)),
c AS (SELECT run_id, epoch, split, attribute, value, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives, sum(place) FILTER (WHERE label = 1) AS places,
             count(*) FILTER (WHERE label = 1 AND score > 0.35) AS hits,
             count(*) FILTER (WHERE label = 0 AND score <= 0.35) AS passes FROM k GROUP BY ALL)
SELECT run_id, epoch, split, attribute, value, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (places - positives * (positives + 1) / 2) / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 THEN hits / positives END AS sensitivity,
       CASE WHEN negatives > 0 THEN passes / negatives END AS specificity
FROM c
"""


def choose_release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best checkpoint with its threshold of highest F1, ranked by validation loss; writes the table."""
    best = cut_lineage(hi.review(tables.load(spark, data_dir, "epoch_log"))
                       .where("best_epoch is not null").select("run_id", "best_epoch", "best_val_loss"))
    ranked = profiling.ordered_position(best.withColumn("_order", F.struct("best_val_loss", "run_id")), "_order", "rank")
    scored = _scored(spark, data_dir).where("split = 'val'").join(
        best.select("run_id", F.col("best_epoch").alias("epoch")), ["run_id", "epoch"])
    run = ["run_id"]
    counts = cut_lineage(ev.score_counts(scored, run))
    f1 = F.struct("f1", (-F.col("threshold")).alias("lower"), "precision", "recall")
    chosen = ev.f1_by_threshold(counts, run).where("f1 is not null").groupBy(*run).agg(F.max(f1).alias("m")).select(
        *run, (-F.col("m.lower")).alias("threshold"), "m.precision", "m.recall", "m.f1")
    areas = ev.roc_auc(counts, run).join(ev.average_precision(counts, run), run)
    return cut_lineage(ranked.join(areas, run, "left").join(chosen, run, "left").select(
        "rank", "run_id", "best_epoch", "best_val_loss",
        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias("scored"),
        "auc", "average_precision", "threshold", "precision", "recall", "f1"))


CHOOSE_RELEASE_MODEL_SQL = f"""
WITH runs AS (SELECT run_id, best_epoch, best_val_loss FROM ({TRAINING_HISTORY_REVIEW_SQL}) WHERE best_epoch IS NOT NULL),
a AS ({ROC_AUC_SQL}), p AS ({AVERAGE_PRECISION_SQL}), f AS ({F1_BY_THRESHOLD_SQL}),
n AS (SELECT run_id, epoch, count(*) AS scored FROM (SELECT DISTINCT * FROM model_scores)
      WHERE split = 'val' AND score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
t AS (SELECT * FROM f WHERE split = 'val' AND f1 IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY f1 DESC, threshold) = 1)
SELECT row_number() OVER (ORDER BY best_val_loss, runs.run_id)::INTEGER AS rank, runs.run_id, best_epoch, best_val_loss,
       coalesce(n.scored, 0) AS scored, a.auc, p.average_precision, t.threshold, t.precision, t.recall, t.f1
FROM runs LEFT JOIN n ON n.run_id = runs.run_id AND n.epoch = best_epoch
LEFT JOIN a ON a.run_id = runs.run_id AND a.epoch = best_epoch AND a.split = 'val'
LEFT JOIN p ON p.run_id = runs.run_id AND p.epoch = best_epoch AND p.split = 'val'
LEFT JOIN t ON t.run_id = runs.run_id AND t.epoch = best_epoch
"""
