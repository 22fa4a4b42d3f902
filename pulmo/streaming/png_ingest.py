"""The PNG ingest as a stream over arriving image-file batches.

Decoded images and quarantined files go to one Parquet table partitioned by
status, written by the file sink: its commit log and the source's checkpoint
make every input file appear exactly once, across restarts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.session import job_dir
from pulmo.sources import png
from pulmo.sources.tables import FILES, table_path
from pulmo.streaming.common import arriving_files, run_to_completion

OUTPUT_COLUMNS = ["path", "image_index", "height", "width", "pixels"]


def start_png_ingest(spark: SparkSession, source_dir: str, out_dir: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the stream; ``out_dir``/decoded is the table, ``out_dir``/checkpoint its state."""
    stream = arriving_files(spark, source_dir, FILES, pattern, max_files_per_trigger)
    decoded = png.decode_png_files(stream).withColumn(
        "status", F.when(F.col("error").isNull(), "image").otherwise("quarantine"))
    writer = (decoded.writeStream.format("parquet").partitionBy("status")
              .option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(f"{out_dir}/decoded")


def ingested_images(spark: SparkSession, out_dir: str) -> DataFrame:
    """The image table written by the stream so far."""
    return spark.read.parquet(f"{out_dir}/decoded").where("status = 'image'").select(*OUTPUT_COLUMNS)


def stream_ingest_png(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the image-file table as arriving files and returns the ingested images."""
    out = job_dir(spark, "stream_ingest_png")
    run_to_completion(start_png_ingest(spark, table_path(data_dir, "png_files"), out))
    return ingested_images(spark, out)
