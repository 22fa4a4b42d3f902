"""Image-file queries: catalog, links between studies and files, PNG ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo import versions
from pulmo.operators import cohorts as co
from pulmo.operators import linking
from pulmo.plans.cohorts import SQL_MEMBERS
from pulmo.plans.common import SQL_STUDIES, studies, study_entries
from pulmo.session import job_dir
from pulmo.sources import png, tables

# Reference SQL: '.png' files with their base names.
SQL_PNG = """
WITH png AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS base, length, content
             FROM png_files WHERE suffix(path, '.png')),
chosen AS (SELECT base AS image_index, min(path) AS path, count(*) AS files FROM png GROUP BY base)
"""


def png_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "png_files")


def scan_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """'.png' files as path, base name, image folder and length."""
    return linking.image_catalog(png_files(spark, data_dir))


SCAN_IMAGE_CATALOG_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS image_index,
       nullif(regexp_extract(path, '(?:^|/)(images_[^/]*)(?:/|$)', 1), '') AS folder, length
FROM png_files WHERE suffix(path, '.png')
"""


def attach_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study with the smallest '.png' path of its base name (or null) and the file count."""
    return linking.attach_paths(studies(spark, data_dir), png_files(spark, data_dir))


ATTACH_PATHS_SQL = SQL_STUDIES + SQL_PNG.replace("WITH png", ", png") + """
SELECT s.image_index, s.patient_id, c.path, coalesce(c.files, 0)::BIGINT AS files
FROM studies s LEFT JOIN chosen c USING (image_index)
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and studies found, and how many of each side match, in one row."""
    return linking.catalog_coverage(study_entries(spark, data_dir), png_files(spark, data_dir))


CATALOG_COVERAGE_SQL = SQL_PNG + """
, keys AS (SELECT DISTINCT image_index FROM study_entries)
SELECT (SELECT count(*) FROM png)::BIGINT AS files,
       (SELECT count(*) FROM chosen)::BIGINT AS names,
       (SELECT count(*) FROM keys)::BIGINT AS studies,
       (SELECT count(*) FROM keys WHERE image_index IN (SELECT image_index FROM chosen))::BIGINT AS linked,
       (SELECT count(*) FROM keys WHERE image_index NOT IN (SELECT image_index FROM chosen))::BIGINT
         AS studies_without_file,
       (SELECT count(*) FROM chosen WHERE image_index NOT IN (SELECT image_index FROM keys))::BIGINT
         AS names_without_study,
       (SELECT count(*) FROM chosen WHERE files >= 2)::BIGINT AS repeated_names
"""


def cohort_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort members with no '.png' file of their base name."""
    members = co.select_cohorts(studies(spark, data_dir))
    names = linking.image_catalog(png_files(spark, data_dir)).select("image_index")
    return members.join(names, "image_index", "left_anti").select("cohort", "image_index")


COHORT_MISSING_FILES_SQL = SQL_MEMBERS + """
SELECT cohort, image_index FROM members
WHERE image_index NOT IN (SELECT regexp_extract(path, '([^/]*)$', 1) FROM png_files WHERE suffix(path, '.png'))
"""


def duplicate_image_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base names in more than one folder, the path a link picks, and whether the bytes agree."""
    return linking.duplicate_names(png_files(spark, data_dir))


DUPLICATE_IMAGE_NAMES_SQL = SQL_PNG + """
SELECT base AS image_index, count(*)::BIGINT AS copies, min(path) AS chosen_path,
       count(DISTINCT content) = 1 AS same_content
FROM png GROUP BY base HAVING count(*) >= 2
"""


def _with_status(files: DataFrame) -> DataFrame:
    return png.decode_png_files(files).withColumn(
        "status", F.when(F.col("error").isNull(), "image").otherwise("quarantine"))


def run_ingest_png(files: DataFrame, out_dir: str) -> DataFrame:
    """Decode new '.png' files into ``out_dir``/decoded, partitioned by status.

    ``status=image`` holds decoded images and ``status=quarantine`` the files
    that failed with their reason.  Paths already present in either part are
    skipped, and each run appends in one committed write, so a rerun adds
    nothing and a run stopped before its commit is simply repeated, also when
    it was the first and left a folder without data.
    """
    spark = files.sparkSession
    target = f"{out_dir}/decoded"
    todo = files.where(F.col("path").endswith(".png"))
    written = spark.read.schema(_with_status(files).schema)
    if versions.exists(spark, target):
        todo = linking.with_membership(todo, written.parquet(target).select("path"), "done").where("not done").drop("done")
    _with_status(todo).write.mode("append").partitionBy("status").parquet(target)
    return written.parquet(target).where("status = 'image'").select("path", "image_index", "height", "width", "pixels")


def ingest_png_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: the image table of every decodable PNG, failures quarantined.

    With ``out_dir``, an earlier run in that folder is resumed.
    """
    return run_ingest_png(png_files(spark, data_dir), out_dir or job_dir(spark, "ingest_png_images"))


def png_quarantine(out_dir: str, spark: SparkSession) -> DataFrame:
    """The quarantined files of an ingest folder with their reasons."""
    return spark.read.parquet(os.path.join(out_dir, "decoded")).where("status = 'quarantine'").select(
        "path", F.col("error").alias("reason"))
