"""Tables and models that are replaced as a whole: each run writes a new version, readers see the last published one."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "version string, published_at timestamp"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def new_version(out_dir: str) -> tuple[str, str]:
    """The name and folder of a version that readers do not see yet."""
    version = uuid.uuid4().hex
    return version, f"{out_dir}/versions/{version}"


def publish(spark: SparkSession, out_dir: str, version: str) -> None:
    """Makes a complete version the one that readers see."""
    now = datetime.datetime.now(datetime.timezone.utc)
    spark.createDataFrame([(version, now)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{out_dir}/published")


def latest(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the version published last, or None before the first."""
    if not exists(spark, f"{out_dir}/published"):
        return None
    last = spark.read.schema(PUBLISHED).parquet(f"{out_dir}/published").agg(F.max_by("version", "published_at")).first()[0]
    return last and f"{out_dir}/versions/{last}"
