"""Evaluation of scored rows: curves, areas, thresholds and confusion counts.

All curve measures share one table: per group and distinct score, the
positives and negatives at that score and the cumulative true and false
positives of every score at or above it (tied scores move together).

The cumulative sums are computed without a window over a whole group: scores
are first reduced to one row per (group, score); those rows are cut into ranges of
near equal row counts, range totals are accumulated on the small (group, range)
table, and each range then adds its offset to a running sum inside the range.
A group holding a large share of all rows is thereby spread over many tasks,
however close its scores lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulmo.session import cut_lineage

GROUP = ["run_id", "epoch", "split"]


def scored_rows(scores: DataFrame) -> DataFrame:
    """Distinct rows with a usable score (neither null nor NaN)."""
    return scores.distinct().where(F.col("score").isNotNull() & ~F.isnan("score"))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def score_ranges(per_score: DataFrame, group=GROUP) -> DataFrame:
    """Adds ``_b``, the range of each row in the order of group and falling ``score``.

    The bounds are sampled from the rows, so the table is written once: every
    later read sees the same ranges.
    """
    return cut_lineage(per_score.repartitionByRange(*group, F.desc("score")).withColumn("_b", F.spark_partition_id()))


def score_counts(scored: DataFrame, group=GROUP, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Per (group, distinct score): pos, neg, tp, fp (at or above the score), P and N."""
    group = list(group)
    per_score = scored.groupBy(*group, F.col(score_col).alias("score")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"))
    per_score = score_ranges(per_score, group)
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    wb = Window.partitionBy(*group).orderBy("_b")
    offsets = per_bucket.select(
        *group, "_b",
        F.coalesce(F.sum("_bp").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_on"),
        F.sum("_bp").over(Window.partitionBy(*group)).alias("P"),
        F.sum("_bn").over(Window.partitionBy(*group)).alias("N"))
    ws = (Window.partitionBy(*group, "_b").orderBy(F.desc("score"))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_score.join(offsets, group + ["_b"])
            .select(*group, "score", "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(ws)).alias("tp"),
                    (F.col("_on") + F.sum("neg").over(ws)).alias("fp"),
                    F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N")))


def roc_curve(counts: DataFrame, group=GROUP) -> DataFrame:
    """FPR and TPR at each distinct score, plus the (0, 0) start row with null threshold."""
    group = list(group)
    pts = counts.select(*group, F.col("score").alias("threshold"),
                        _rate(F.col("fp"), F.col("N")).alias("fpr"), _rate(F.col("tp"), F.col("P")).alias("tpr"))
    start = counts.select(*group).distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def roc_auc(counts: DataFrame, group=GROUP) -> DataFrame:
    """Trapezoid area under the ROC curve: the share of (positive, negative) pairs
    ordered correctly, ties counting one half.  Null without positives or negatives."""
    group = list(group)
    g = counts.groupBy(*group).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos"))).alias("_s"))
    return g.select(*group, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("_s") / (2.0 * F.col("positives") * F.col("negatives"))).alias("auc"))


def pr_curve(counts: DataFrame, group=GROUP) -> DataFrame:
    """Precision and recall for score >= each distinct threshold, plus the (1, 0) end row."""
    group = list(group)
    pts = counts.select(*group, F.col("score").alias("threshold"),
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        _rate(F.col("tp"), F.col("P")).alias("recall"))
    end = counts.select(*group).distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def average_precision(counts: DataFrame, group=GROUP) -> DataFrame:
    """Sum over thresholds of recall gain (pos / P) times precision; null when P is 0."""
    group = list(group)
    g = counts.groupBy(*group).agg(
        F.first("P").alias("P"), F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"))
    return g.select(*group, _rate(F.col("_s"), F.col("P")).alias("average_precision"))


def f1_by_threshold(counts: DataFrame, group=GROUP) -> DataFrame:
    """Precision, recall and F1 = 2 tp / (tp + fp + P) at each distinct threshold."""
    group = list(group)
    f1 = F.when(F.col("P") == 0, F.lit(None)).when(F.col("tp") == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P")))
    return counts.select(*group, F.col("score").alias("threshold"),
                         (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                         _rate(F.col("tp"), F.col("P")).alias("recall"), f1.cast("double").alias("f1"))


def operating_point(f1_rows: DataFrame, t: float = 0.35, group=GROUP) -> DataFrame:
    """The row whose threshold is nearest ``t``; the lower threshold wins a tie.

    Distances are taken between decimals, so that 0.34 and 0.36 around 0.35 are
    a tie despite binary floating point; infinite thresholds are the furthest.  The choice is a
    ``min`` over structs, aggregated partially in every task, so a group with
    many distinct scores is never gathered into one task.
    """
    group = list(group)
    dist = F.abs(F.col("threshold").cast("decimal(38,18)") - F.lit(float(t)).cast("decimal(38,18)"))
    best = F.min(F.struct(dist.isNull().alias("_far"), dist.alias("_d"), F.col("threshold"), F.col("precision"),
                          F.col("recall"), F.col("f1"))).alias("_m")
    return f1_rows.groupBy(*group).agg(best).select(*group, "_m.threshold", "_m.precision", "_m.recall", "_m.f1")


def best_f1(f1_rows: DataFrame, group=GROUP) -> DataFrame:
    """Per group the highest F1 and its threshold (the lower threshold among equals);
    both null when no F1 is defined.  A partial-aggregating ``max`` over structs."""
    group = list(group)
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("_neg"))).alias("_m")
    g = f1_rows.groupBy(*group).agg(best)
    return g.select(*group, F.col("_m.f1").alias("best_f1"),
                    F.when(F.col("_m.f1").isNotNull(), -F.col("_m._neg")).alias("best_threshold"))


def decision(score: Column, t: float) -> Column:
    """1 above ``t``, 0 at or below, null for null or NaN scores."""
    return F.when(score.isNull() | F.isnan(score), F.lit(None)).when(score > F.lit(float(t)), 1).otherwise(0)


def outcome_tags(scored: DataFrame, t: float = 0.35) -> DataFrame:
    """Predicted class at ``t`` (strictly above is positive) and the TP/FP/TN/FN tag."""
    pred = (F.col("score") > F.lit(float(t))).cast("int")
    tag = (F.when((F.col("label") == 1) & (pred == 1), "TP").when((F.col("label") == 0) & (pred == 1), "FP")
           .when((F.col("label") == 0) & (pred == 0), "TN").when((F.col("label") == 1) & (pred == 0), "FN"))
    return scored.withColumn("predicted", pred).withColumn("outcome", tag)


def confusion_counts(tags: DataFrame, group=GROUP) -> DataFrame:
    """Four rows per group, one per outcome, zero counts included."""
    group = list(group)
    outcomes = ["TP", "FP", "TN", "FN"]
    g = tags.groupBy(*group).agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    cells = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("n")) for o in outcomes])
    return g.select(*group, F.inline(cells))


def epoch_metrics(scored: DataFrame, group=GROUP, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy (scores clipped to [eps, 1 - eps]) and accuracy at 0.5."""
    group = list(group)
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    ce = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = (F.when(F.col("score") > 0.5, 1).otherwise(0) == F.col("label")).cast("double")
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.avg(ce).alias("loss"),
                                      F.avg(hit).alias("accuracy"))
