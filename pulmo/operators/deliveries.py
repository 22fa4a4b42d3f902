"""Later deliveries of study records merged into a table that has one row per study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "image_index"
# Which file a record came in; the later file wins, among equals the greater path.
FILE = ["modification_time", "path"]


def deciding_files(records: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """The file that decides each study: the last that holds a record of it, as (``image_index``, FILE).

    ``decided`` is the result for earlier deliveries, which a file that arrives
    late does not overrule.  A partial maximum: one row per study and task is shuffled.
    """
    seen = records.select(KEY, *FILE)
    seen = seen if decided is None else seen.unionByName(decided.select(KEY, *FILE))
    return seen.groupBy(KEY).agg(F.max(F.struct(*FILE)).alias("_file")).select(KEY, "_file.*")


def deciding_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """The distinct records in the deciding files, with ``_versions``, the number of them per study.

    Studies with two or more are in conflict with themselves.
    """
    distinct = records.join(files, [KEY, *FILE], "left_semi").distinct()
    versions = distinct.groupBy(KEY).agg(F.count("*").alias("_versions"))
    return distinct.join(versions, KEY)


def merge_studies(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Every study of either side once, the update where there is one, and what it did as ``change``.

    Both sides have the same columns and one row per study.  ``change`` is
    ``added``, ``changed`` or ``unchanged``; nulls equal nulls.
    """
    rest = [c for c in current.columns if c != KEY]
    old = current.select(KEY, F.struct(*rest).alias("_old"))
    new = updates.select(KEY, F.struct(*rest).alias("_new"))
    same = F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old"))
    change = F.when(F.col("_old").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return (old.join(new, KEY, "full").withColumn("_row", F.coalesce("_new", "_old"))
            .select(KEY, "_row.*", change.alias("change")))
