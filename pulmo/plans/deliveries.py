"""Jobs that keep results up to date as CSV deliveries arrive: the study table, its split, and patients per label.

Each job publishes one version a run, from which the next run goes on.  A
version of the study table holds, beside ``studies``:

* ``quarantine``: the raw records of studies whose deciding file contradicts itself;
* ``decided``: the file that decided each delivered study, so that a file which
  arrives late does not undo a newer one, and the order of runs does not matter;
* ``rejected``: files and records that could not be read, by reason;
* ``report``: studies by what the run did to them, and keys in quarantine.

A run reads the version before it and its own files, never the files of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo import versions
from pulmo.operators import deliveries as de
from pulmo.operators import label_counts, sampling as sa
from pulmo.plans import cleaning
from pulmo.plans.common import studies, study_entries
from pulmo.plans.sampling import SEED, stratified_split
from pulmo.session import cut_lineage, job_dir
from pulmo.sources import metadata_files as mf
from pulmo.sources.metadata import CANONICAL
from pulmo.sources.tables import load


def full_records(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accepted records of the full dialect that name a study, as written, with their file's time."""
    times = files.select("path", "modification_time")
    records = mf.accepted_records(parsed).where("dialect = 'full' and image_index is not null")
    return records.join(times, "path").select(*de.FILE, *CANONICAL)


def run_merge_exports(files: DataFrame, out_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Merges the delivered ``files`` and publishes the new study table in ``out_dir``; returns it with ``change``.

    ``current`` is the cleaned study table to start from.  Without it the run
    goes on from the version published last in ``out_dir``.  A study whose
    deciding file holds two or more different records goes to quarantine and
    keeps the row that it has.  Merging the same files again changes no row.
    """
    spark = files.sparkSession
    decided = conflicts = None
    if current is None:
        current, decided, conflicts = (cleaning.published(spark, out_dir, t) for t in ("studies", "decided", "quarantine"))
        current = current.drop("change")
    version, folder = versions.new_version(out_dir)

    def written(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{table}")

    parsed = cut_lineage(mf.parse_metadata_files(files))
    written(mf.rejected_records(parsed), "rejected")
    records = full_records(files, parsed)
    deciding = written(de.deciding_files(records, decided), "decided")
    chosen = cut_lineage(de.deciding_records(records, deciding))
    quarantine = chosen.where("_versions > 1").drop("_versions")
    if conflicts is not None:
        # Earlier conflicts stay as long as no newer file settles them.
        quarantine = quarantine.unionByName(conflicts.join(deciding, [de.KEY, *de.FILE], "left_semi")).distinct()
    quarantine = written(quarantine, "quarantine")
    single = chosen.where("_versions = 1").select(*CANONICAL).withColumn("patient_age", F.col("patient_age").cast("int"))
    merged = written(de.merge_studies(current, cleaning.cleaned_studies(single)), "studies")
    written(merged.groupBy("change").agg(F.count("*").alias("studies")).union(
        quarantine.agg(F.lit("quarantined"), F.count_distinct(de.KEY))), "report")
    versions.publish(spark, out_dir, version)
    return merged


def merge_study_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned study table brought up to date with all delivered files; each study with what changed.

    The updated table is published in ``out_dir``, or a new job folder, from
    which ``run_merge_exports`` takes the next delivery.
    """
    current = cut_lineage(cleaning.cleaned_studies(studies(spark, data_dir)))
    return run_merge_exports(load(spark, data_dir, "metadata_files"), out_dir or job_dir(spark, "merge_study_exports"), current)


def run_extend_split(studies_df: DataFrame, out_dir: str, seed=SEED, previous: DataFrame | None = None) -> DataFrame:
    """Places the studies that have no side yet and publishes everyone's side in ``out_dir``.

    ``studies_df`` has ``image_index`` and ``target``; those without a target are
    left out.  ``previous`` (``image_index, split``) is the assignment to keep,
    by default the one published last in ``out_dir``.  No study changes sides.
    """
    spark = studies_df.sparkSession
    if previous is None:
        previous = cleaning.published(spark, out_dir, "assignment")
    known = previous.select("image_index", F.col("split").alias("previous_split"))
    rows = cut_lineage(studies_df.where("target is not null").select("image_index", "target").join(known, "image_index", "left"))
    version, folder = versions.new_version(out_dir)
    sa.extend_split(rows, "target", "image_index", seed).select("image_index", "target", "previous_split", "split").write.parquet(
        f"{folder}/assignment")
    versions.publish(spark, out_dir, version)
    return spark.read.parquet(f"{folder}/assignment")


def extend_stratified_split(spark: SparkSession, data_dir: str, seed=SEED, out_dir: str | None = None) -> DataFrame:
    """The stratified split carried on over all delivered studies, with each study's side before."""
    merged = merge_study_exports(spark, data_dir)
    return run_extend_split(merged, out_dir or job_dir(spark, "extend_stratified_split"), seed, stratified_split(spark, data_dir, seed))


def run_label_patients(records: DataFrame, out_dir: str) -> DataFrame:
    """Adds ``records (delivered, finding_labels, patient_id)`` to the counts stored in ``out_dir``; returns all totals.

    Only the new records are read; earlier ones are there as daily counts.
    """
    spark = records.sparkSession
    earlier = [cleaning.published(spark, out_dir, "counts")] if versions.latest(spark, out_dir) else []
    version, folder = versions.new_version(out_dir)
    label_counts.merged_counts(label_counts.daily_counts(records), *earlier).write.parquet(f"{folder}/counts")
    versions.publish(spark, out_dir, version)
    return label_counts.running_totals(spark.read.parquet(f"{folder}/counts"))


def label_patients_by_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patients and records per label in the full export, and after each day of deliveries of both dialects."""
    out = out_dir or job_dir(spark, "label_patients_by_delivery")
    first = study_entries(spark, data_dir).select(F.lit(None).cast("date").alias("delivered"), "finding_labels", "patient_id")
    run_label_patients(first, out)
    files = load(spark, data_dir, "metadata_files")
    days = files.select("path", F.to_date("modification_time").alias("delivered"))
    records = mf.accepted_records(mf.parse_metadata_files(files)).join(days, "path")
    return run_label_patients(records.select("delivered", "finding_labels", "patient_id"), out)
