"""Training-history queries over the per-epoch log (``epoch_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulmo.operators import history as hi
from pulmo.session import job_dir
from pulmo.sources import tables

# Reference SQL: resolved epochs (latest logged row wins) with improvement marks.
SQL_MARKED = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss ASC NULLS LAST,
           loss ASC NULLS LAST, binary_accuracy ASC NULLS LAST, val_binary_accuracy ASC NULLS LAST) AS rn
  FROM epoch_log) WHERE rn = 1),
m AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM r),
i AS (SELECT *, val_loss IS NOT NULL AND (best_before IS NULL OR val_loss < best_before) AS improved FROM m),
b AS (SELECT *, coalesce(epoch = max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id), false) AS is_best
      FROM i),
s AS (SELECT *, epoch - coalesce(max(CASE WHEN improved THEN epoch END) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since FROM b),
stops AS (SELECT run_id, max(CASE WHEN improved THEN epoch END) AS best_epoch, max(epoch) AS last_epoch,
                 min(CASE WHEN since = 7 THEN epoch END) AS stop_epoch FROM s GROUP BY run_id)
"""


def _log(spark, data_dir):
    return tables.load(spark, data_dir, "epoch_log")


def select_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs that strictly improve the best validation loss so far, and the best epoch."""
    m = hi.mark_improvements(hi.resolve_epochs(_log(spark, data_dir)))
    return m.select("run_id", "epoch", "val_loss", "best_before", "improved", "is_best")


SELECT_CHECKPOINT_SQL = SQL_MARKED + "SELECT run_id, epoch, val_loss, best_before, improved, is_best FROM b"


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: best epoch, last epoch and the epoch at which training stops."""
    return hi.stopping(hi.mark_improvements(hi.resolve_epochs(_log(spark, data_dir))))


EARLY_STOP_EPOCH_SQL = SQL_MARKED + "SELECT * FROM stops"


def run_training_history_review(log: DataFrame, out_dir: str) -> DataFrame:
    """Writes the resolved history (history/) and the per-run review (review/)."""
    spark = log.sparkSession
    hi.mark_improvements(hi.resolve_epochs(log)).write.mode("errorifexists").parquet(f"{out_dir}/history")
    hi.review(log).write.mode("errorifexists").parquet(f"{out_dir}/review")
    return spark.read.parquet(f"{out_dir}/review")


def training_history_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole history job: resolved history written, one summary row per run."""
    return run_training_history_review(_log(spark, data_dir), job_dir(spark, "training_history_review"))


TRAINING_HISTORY_REVIEW_SQL = SQL_MARKED + """
, rs AS (SELECT run_id, max(n) >= 2 AS restarted FROM (
          SELECT run_id, epoch, count(*) AS n FROM (SELECT DISTINCT * FROM epoch_log) GROUP BY 1, 2) GROUP BY 1),
pr AS (SELECT run_id, count(*)::INTEGER AS epochs, max(CASE WHEN is_best THEN val_loss END) AS best_val_loss,
              arg_max({'l': loss, 'v': val_loss}, epoch).l AS final_loss,
              arg_max({'l': loss, 'v': val_loss}, epoch).v AS final_val_loss FROM b GROUP BY run_id)
SELECT run_id, epochs, restarted, best_epoch, best_val_loss, stop_epoch, final_loss, final_val_loss
FROM pr JOIN stops USING (run_id) JOIN rs USING (run_id)
"""
