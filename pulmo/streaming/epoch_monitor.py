"""A live per-run training review over a stream of epoch-log rows.

Each micro-batch (1) stores its raw rows under raw/batch=<id>/attempt=<uuid>
and (2) recomputes the review of the runs it touched from all stored rows of
those runs, with the same operator as the batch job, into
result/batch=<id>/attempt=<uuid>.  A batch replayed after a failure has the same
rows, so readers keep one committed attempt per batch; nothing is overwritten or
deleted.  The current result is the latest batch's row of each run, so a restart
neither loses nor double counts rows, and arrival order does not matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.operators import history as hi
from pulmo.session import job_dir
from pulmo.sources.tables import EPOCH_LOG, table_path
from pulmo.streaming.common import arriving_files, run_to_completion

REVIEW_COLUMNS = ["run_id", "epochs", "restarted", "best_epoch", "best_val_loss", "stop_epoch",
                  "final_loss", "final_val_loss"]


_STORED = T.StructType(EPOCH_LOG.fields + [T.StructField("batch", T.LongType()),
                                           T.StructField("attempt", T.StringType()),
                                           T.StructField("bucket", T.IntegerType())])
# Stored rows are partitioned by a hash bucket of run_id, so a micro-batch reads
# only the buckets of the runs it touched.
RUN_BUCKETS = 64


def _bucket(col="run_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(RUN_BUCKETS)).cast("int")


def one_attempt(df: DataFrame) -> DataFrame:
    """Rows of one committed attempt per batch (the smallest attempt id)."""
    first = df.select("batch", "attempt").distinct().groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return df.join(first, ["batch", "attempt"])


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        batch.withColumn("bucket", _bucket()).write.mode("errorifexists").partitionBy("bucket").parquet(
            f"{out_dir}/raw/batch={batch_id}/attempt={attempt}")
        # At most RUN_BUCKETS small integers: the buckets this batch touched.
        buckets = [r[0] for r in batch.select(_bucket().alias("b")).distinct().collect()]
        stored = spark.read.schema(_STORED).parquet(f"{out_dir}/raw").where(F.col("bucket").isin(buckets))
        stored = one_attempt(stored.where(F.col("batch") <= batch_id)).drop("batch", "attempt", "bucket")
        touched = batch.select("run_id").distinct()
        runs = stored.join(touched, "run_id", "left_semi")
        hi.review(runs).select(*REVIEW_COLUMNS).write.mode("errorifexists").parquet(
            f"{out_dir}/result/batch={batch_id}/attempt={attempt}")
    return handle


def start_epoch_monitor(spark: SparkSession, source_dir: str, out_dir: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = arriving_files(spark, source_dir, EPOCH_LOG, pattern, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_process(out_dir)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_review(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest review row of every run seen so far."""
    r = one_attempt(spark.read.parquet(f"{out_dir}/result"))
    w = Window.partitionBy("run_id").orderBy(F.desc("batch"))
    return r.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*REVIEW_COLUMNS)


def stream_epoch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the epoch log as arriving files and returns the per-run review."""
    out = job_dir(spark, "stream_epoch_monitor")
    run_to_completion(start_epoch_monitor(spark, table_path(data_dir, "epoch_log"), out))
    return current_review(spark, out)
