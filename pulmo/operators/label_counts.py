"""Patients per label of a growing collection: small stored counts that further records only add to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulmo.functions import labels

# Sketches keep up to 2 ** LG_ENTRIES hashes: exact up to there, within 1 percent or so beyond.
LG_ENTRIES = 14
# The label under which a day is kept on which records arrived, whatever their labels.
ANY = None


def daily_counts(records: DataFrame) -> DataFrame:
    """``delivered, label, records, patients`` of ``records (delivered, finding_labels, patient_id)``.

    ``patients`` is a sketch of the distinct patients.  A row without a label
    stands for the day itself.  Counts and sketches are formed in every task, so
    one row per day, label and task is shuffled.
    """
    found = F.array_union(F.array(F.lit(ANY).cast("string")), F.coalesce(labels.label_tokens(), F.array().cast("array<string>")))
    return records.select("delivered", F.explode(found).alias("label"), "patient_id").groupBy("delivered", "label").agg(
        F.count("*").alias("records"), F.theta_sketch_agg("patient_id", LG_ENTRIES).alias("patients"))


def merged_counts(*counts: DataFrame) -> DataFrame:
    """Daily counts of several runs as one table; records of one day add up."""
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    return every.groupBy("delivered", "label").agg(F.sum("records").alias("records"),
                                                   F.theta_union_agg("patients", LG_ENTRIES).alias("patients"))


def running_totals(counts: DataFrame) -> DataFrame:
    """Records and patients of every label up to and including each day, from its first day on.

    Works on daily counts alone.  The days themselves, one value each, pass
    through the driver.
    """
    days = [r["delivered"] for r in counts.where("label is null").select("delivered").distinct().collect()]
    if not days:
        days = [None]
    known = counts.where("label is not null")
    empty = known.select("label").distinct().select(
        F.explode(F.array(*[F.lit(day).cast("date") for day in days])).alias("delivered"), "label",
        F.lit(0).cast("long").alias("records"), F.lit(None).cast("binary").alias("patients"))
    each = known.unionByName(empty).groupBy("delivered", "label").agg(
        F.sum("records").alias("records"), F.theta_union_agg("patients", LG_ENTRIES).alias("patients"))
    so_far = Window.partitionBy("label").orderBy(F.col("delivered").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = each.select("delivered", "label", F.sum("records").over(so_far).alias("records"),
                         F.theta_union_agg("patients", LG_ENTRIES).over(so_far).alias("patients"))
    return totals.where("records > 0").withColumn("patients", F.theta_sketch_estimate("patients"))
