"""Links between studies and image files by base name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulmo.functions.paths import base_name, image_folder, is_png_path
from pulmo.session import cut_lineage


def image_catalog(files: DataFrame) -> DataFrame:
    """'.png' files as path, image_index (base name), folder and length; content unread."""
    return files.where(is_png_path("path")).select(
        "path", base_name("path").alias("image_index"), image_folder("path").alias("folder"), "length")


def chosen_paths(files: DataFrame) -> DataFrame:
    """One row per base name: the smallest path holding it and the number of files."""
    return (image_catalog(files).groupBy("image_index")
            .agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("files")))


def attach_paths(studies: DataFrame, files: DataFrame, keep=("image_index", "patient_id")) -> DataFrame:
    """Every study with its chosen path (null if none) and number of files; never adds rows."""
    chosen = chosen_paths(files)
    return (studies.select(*keep).join(chosen, "image_index", "left")
            .select(*keep, "path", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")))


def catalog_coverage(study_keys: DataFrame, files: DataFrame) -> DataFrame:
    """Files, names and studies, how many of each side link, and repeated names, as one row.

    One full outer join of distinct names against distinct study keys gives
    every side's count in a single aggregation.
    """
    names = chosen_paths(files).select("image_index", F.col("files").alias("_files"))
    keys = study_keys.select("image_index").distinct().withColumn("_study", F.lit(True))
    j = names.join(keys, "image_index", "full")
    has_name, has_study = F.col("_files").isNotNull(), F.col("_study").isNotNull()
    return j.agg(
        F.coalesce(F.sum("_files"), F.lit(0)).cast("bigint").alias("files"),
        F.count_if(has_name).alias("names"),
        F.count_if(has_study).alias("studies"),
        F.count_if(has_name & has_study).alias("linked"),
        F.count_if(has_study & ~has_name).alias("studies_without_file"),
        F.count_if(has_name & ~has_study).alias("names_without_study"),
        F.count_if(F.col("_files") >= 2).alias("repeated_names"))


def duplicate_names(files: DataFrame) -> DataFrame:
    """Base names held by two or more files, the path a link picks, and whether
    all copies have identical bytes (compared by SHA-256 computed where read)."""
    rows = files.where(is_png_path("path")).select(
        "path", base_name("path").alias("image_index"), F.sha2("content", 256).alias("_h"))
    g = rows.groupBy("image_index").agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("chosen_path"),
                                        (F.min("_h") == F.max("_h")).alias("same_content"))
    return g.where(F.col("copies") >= 2)


# A membership filter has this many slots of 64 bits, so every task gets it at a fixed size.  Below ten
# million paths it lets through fewer than one file in seven that is not asked for.
SLOTS = 1 << 20
_BIT = "shiftleft(1L, int(shiftrightunsigned(xxhash64(path), 58)))"


def with_membership(files: DataFrame, paths: DataFrame, out: str = "wanted", slots: int = SLOTS) -> DataFrame:
    """Adds ``out``: whether a file's path is in ``paths``, without moving file contents.

    A filter of fixed size tells where a path cannot be.  The files that it lets
    through by mistake are found on paths alone; that short table then corrects
    the answer, so it is exact.
    """
    slot = F.pmod(F.xxhash64("path"), F.lit(slots)).alias("_slot")
    bits = cut_lineage(paths.select(slot, F.expr(_BIT).alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits")))

    def maybe(df: DataFrame) -> DataFrame:
        near = F.coalesce(F.col("_bits").bitwiseAND(F.expr(_BIT)) != 0, F.lit(False))
        return df.select("*", slot).join(F.broadcast(bits), "_slot", "left").withColumn(out, near).drop("_slot", "_bits")

    mistaken = cut_lineage(maybe(files.select("path")).where(out).join(paths.select("path"), "path", "left_anti").select(
        "path", F.lit(True).alias("_mistaken")))
    return (maybe(files).join(mistaken, "path", "left").withColumn(out, F.col(out) & F.col("_mistaken").isNull())
            .select(*files.columns, out))


def files_for_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The file rows whose path is in ``paths``, chosen before any decoding."""
    return with_membership(files, paths).where("wanted").drop("wanted")
