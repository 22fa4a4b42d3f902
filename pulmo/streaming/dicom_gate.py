"""The DICOM acceptance gate as a stream over arriving files.

Headers are read without decoding pixels; unreadable files are gated as
'unreadable' and never stop the stream.  The file sink's commit log with the
checkpoint keeps each path exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulmo.operators import dicom_gate
from pulmo.session import job_dir
from pulmo.sources import dicom
from pulmo.sources.tables import FILES, table_path
from pulmo.streaming.common import arriving_files, run_to_completion

GATE_COLUMNS = ["path", "modality", "body_part", "patient_position", "accepted", "reject_reason"]


def start_gate_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = arriving_files(spark, source_dir, FILES, pattern, max_files_per_trigger)
    gated = dicom_gate.gate(dicom.read_dicom_files(stream, with_pixels=False)).select(*GATE_COLUMNS)
    writer = (gated.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/checkpoint")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(f"{out_dir}/gated")


def gated_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/gated")


def stream_gate_dicoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the DICOM file table as arriving files and returns the gate table."""
    out = job_dir(spark, "stream_gate_dicoms")
    run_to_completion(start_gate_stream(spark, table_path(data_dir, "dicom_files"), out))
    return gated_files(spark, out)
