"""Training histories: restarts resolved, checkpoints chosen, early stopping found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 7


def resolve_epochs(log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged row; a restart's values replace
    earlier ones.  Rows logged at the same time keep the smallest val_loss (nulls
    last), then the smallest loss and accuracies (nulls last), so the choice is
    deterministic.

    The choice is a ``max`` over an ordering struct that carries the row, so it
    aggregates partially in every task: repeated copies of a row never gather
    in one task.
    """
    def smallest_first(c):
        return [F.col(c).isNotNull().alias(f"_has_{c}"), (-F.col(c)).alias(f"_neg_{c}")]

    key = [F.col("logged_at").alias("_at")]
    for c in ("val_loss", "loss", "binary_accuracy", "val_binary_accuracy"):
        key += smallest_first(c)
    payload = [F.col(c) for c in ("loss", "val_loss", "binary_accuracy", "val_binary_accuracy", "logged_at")]
    best = F.max(F.struct(*key, *payload)).alias("_best")
    return log.groupBy("run_id", "epoch").agg(best).select(
        "run_id", "epoch", *[F.col(f"_best.{c}").alias(c) for c in
                             ("loss", "val_loss", "binary_accuracy", "val_binary_accuracy", "logged_at")])


# Epochs per bucket of the two-level running aggregates below.
EPOCH_BUCKET = 64


def running(df: DataFrame, value: Column, how: str, include_current: bool, run: str = "run_id",
            order: str = "epoch", bucket: int = EPOCH_BUCKET) -> DataFrame:
    """Adds ``_running``: the min or max of ``value`` over earlier (and optionally the
    current) rows of each run in ``order``, nulls ignored.

    Rows are cut into buckets of ``bucket`` consecutive epochs.  Bucket results are
    accumulated on the small (run, bucket) table and joined back; the only window
    runs inside a bucket, so a run with very many rows spreads over many tasks.
    """
    agg = F.min if how == "min" else F.max
    pick = F.least if how == "min" else F.greatest
    d = df.withColumn("_v", value).withColumn("_eb", F.floor(F.col(order) / bucket).cast("bigint"))
    per = d.groupBy(run, "_eb").agg(agg("_v").alias("_bv"))
    before = per.select(run, "_eb", agg("_bv").over(
        Window.partitionBy(run).orderBy("_eb").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    end = Window.currentRow if include_current else -1
    inside = agg("_v").over(Window.partitionBy(run, "_eb").orderBy(order).rowsBetween(Window.unboundedPreceding, end))
    return (d.join(before, [run, "_eb"]).withColumn("_running", pick(F.col("_prev"), inside))
            .drop("_v", "_eb", "_prev"))


def mark_improvements(epochs: DataFrame) -> DataFrame:
    """best_before, improved (strictly below every earlier val_loss) and is_best per epoch."""
    e = running(epochs, F.col("val_loss"), "min", include_current=False).withColumnRenamed("_running", "best_before")
    improved = F.col("val_loss").isNotNull() & (F.col("best_before").isNull() | (F.col("val_loss") < F.col("best_before")))
    e = e.withColumn("improved", improved)
    last = e.groupBy("run_id").agg(F.max(F.when(F.col("improved"), F.col("epoch"))).alias("_last"))
    return (e.join(last, "run_id").withColumn("is_best", F.coalesce(F.col("epoch") == F.col("_last"), F.lit(False)))
            .drop("_last"))


def stopping(marked: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: best_epoch, last_epoch and the first epoch ``patience`` after the
    latest improvement at or before it (null when training never stalls that long)."""
    m = running(marked, F.when(F.col("improved"), F.col("epoch")), "max", include_current=True)
    m = m.withColumn("_since", F.col("epoch") - F.coalesce(F.col("_running"), F.lit(0)))
    return m.groupBy("run_id").agg(
        F.max(F.when(F.col("improved"), F.col("epoch"))).alias("best_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(F.col("_since") == patience, F.col("epoch"))).alias("stop_epoch"))


def review(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: epochs, restarted, best and stop epochs, best val_loss, final losses."""
    epochs = resolve_epochs(log)
    marked = mark_improvements(epochs)
    stops = stopping(marked, patience)
    restarted = (log.distinct().groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("run_id").agg(F.max(F.col("_n") >= 2).alias("restarted")))
    per_run = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.max_by(F.struct("loss", "val_loss"), "epoch").alias("_final"),
        F.max_by(F.col("val_loss"), F.when(F.col("is_best"), 1).otherwise(0)).alias("_bvl"),
        F.max(F.col("is_best")).alias("_hasbest"))
    return (per_run.join(stops, "run_id").join(restarted, "run_id")
            .select("run_id", "epochs", "restarted", "best_epoch",
                    F.when(F.col("_hasbest"), F.col("_bvl")).alias("best_val_loss"), "stop_epoch",
                    F.col("_final.loss").alias("final_loss"), F.col("_final.val_loss").alias("final_val_loss")))
