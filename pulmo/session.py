"""Session helpers: a local session for tests and a shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "pulmo") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1024")
               .config("spark.driver.memory", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh folder is made and set,
    since the only machine is the local one.  On a cluster the setting must be
    given: a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="pulmo-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new output folder for one run of a job, under the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/pulmo/{job}/{run}"


def cut_lineage(df):
    """Writes ``df`` once as a Parquet table in a new folder under the shared
    checkpoint folder and returns the table read back.

    Used where a table is read by several later jobs: it is computed once, the
    files survive the loss of executors, and later stages start from them.
    (A reliable ``checkpoint()`` would compute the input twice unless cached.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/pulmo/lineage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
