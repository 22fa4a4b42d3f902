"""Pixel-analytics queries: per-image statistics and cohort intensity comparisons.

Images are the decodable '.png' files.  Per-image statistics come from 256
intensity counts computed where each file is decoded.  A study's image is the
file of its chosen path (the smallest '.png' path with its base name); every
file is decoded once in the task that reads it, so image bytes never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulmo.operators import cohorts as co
from pulmo.operators import imaging, linking, pixels as px
from pulmo.plans.common import studies
from pulmo.plans.files import png_files
from pulmo.session import cut_lineage, job_dir
from pulmo.sources import png


def _counts(spark, data_dir):
    return png.images(png.png_intensity_counts(png_files(spark, data_dir)))


def _pixels(spark, data_dir):
    return png.images(png.decode_png_files(png_files(spark, data_dir)))


# ---------------------------------------------------------------- per image
def image_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each occurring intensity of each image, unmasked."""
    return px.intensity_rows(_counts(spark, data_dir))


def mask_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per image: total, in-band (21..249), dark (<= 20) and bright (>= 250) pixels."""
    return px.mask_counts(_counts(spark, data_dir))


def image_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel count, mean and population standard deviation of each image."""
    return px.image_stats(_counts(spark, data_dir))


def image_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent in-band intensity of each image (smallest among equals)."""
    return px.image_mode(_counts(spark, data_dir))


def rescale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel divided by 255."""
    return imaging.rescale_images(_pixels(spark, data_dir))


def standardize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image z-scored by its own mean and population deviation."""
    return imaging.standardize_images(_pixels(spark, data_dir))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image resampled to 224 x 224 by nearest pixel."""
    return imaging.resize_images(_pixels(spark, data_dir))


def convert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey images as three identical channels, channels last."""
    out = imaging.channel_images(_pixels(spark, data_dir))
    return out.select("path", "height", "width", F.lit(3).alias("channels"), "pixels")


# ---------------------------------------------------------------- cohorts
def study_images(studies_df: DataFrame, files: DataFrame) -> DataFrame:
    """Studies with their chosen path and, when it decodes, its intensity counts.

    Columns: image_index, path (null without file), counts (null when missing
    or undecodable), error.
    """
    chosen = linking.chosen_paths(files).select("image_index", "path")
    counts = png.png_intensity_counts(files).select("path", "counts", "error")
    return (studies_df.select("image_index").join(chosen, "image_index", "left")
            .join(counts, "path", "left").select("image_index", "path", "counts", "error"))


def _member_images(spark, data_dir):
    s = studies(spark, data_dir)
    members = co.select_cohorts(s)
    imgs = study_images(s, png_files(spark, data_dir))
    return members.join(imgs, "image_index")


def _histogram(member_images: DataFrame) -> DataFrame:
    return px.pooled_histogram(member_images.where(F.col("counts").isNotNull()))


def cohort_intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-band intensity counts pooled over each cohort's study images."""
    return _histogram(_member_images(spark, data_dir))


def _cohort_modes(member_images: DataFrame) -> DataFrame:
    hist = _histogram(member_images)
    images = (member_images.where(F.col("counts").isNotNull()).groupBy("cohort")
              .agg(F.count(F.lit(1)).alias("images")))
    return px.pooled_mode(hist).join(images, "cohort")


def cohort_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent pooled in-band intensity of each cohort, with totals."""
    return _cohort_modes(_member_images(spark, data_dir)).select("cohort", "mode", "mode_count", "pixels", "images")


def _candidates(cohort_modes: DataFrame):
    """The candidate cohorts' modes in priority order: at most six scalars."""
    found = {r["cohort"]: r["mode"] for r in cohort_modes.where(
        F.col("cohort").isin(co.CANDIDATE_COHORTS)).select("cohort", "mode").collect()}
    return [(c, found[c]) for c in co.CANDIDATE_COHORTS if found.get(c) is not None]


def _classified(spark, data_dir):
    s = studies(spark, data_dir)
    files = png_files(spark, data_dir)
    # Decoded once: the candidate modes and the classification are two jobs over these counts.
    imgs = cut_lineage(study_images(s, files).where(F.col("counts").isNotNull()))
    members = co.select_cohorts(s).join(imgs, "image_index")
    candidates = _candidates(_cohort_modes(members))
    modes = px.image_mode(imgs).where(F.col("mode").isNotNull())
    return px.nearest_mode(modes, candidates), candidates, s


def nearest_mode_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study image assigned to the candidate cohort with the nearest pooled mode."""
    classified, _, _ = _classified(spark, data_dir)
    return classified


def mode_rule_hit_rate(spark: SparkSession, data_dir: str, first: int = 10) -> DataFrame:
    """Share of each candidate cohort's first ten classified images whose own cohort is nearest."""
    classified, candidates, s = _classified(spark, data_dir)
    cand = F.create_map(*[x for c, m in candidates for x in (F.lit(c), F.lit(int(m)))]) if candidates else None
    members = co.select_cohorts(s).where(F.col("cohort").isin([c for c, _ in candidates]))
    j = members.join(classified, "image_index")
    w = Window.partitionBy("cohort").orderBy("image_index")
    top = j.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= first)
    own = F.abs(F.col("image_mode") - F.element_at(cand, F.col("cohort"))) if cand is not None else F.lit(None)
    return (top.withColumn("hit", (own == F.col("distance")).cast("int"))
            .groupBy("cohort").agg(F.count(F.lit(1)).cast("int").alias("images"),
                                   F.sum("hit").cast("int").alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("images")))


def mode_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the nearest-mode rule picks each cohort for members of each true cohort."""
    classified, candidates, s = _classified(spark, data_dir)
    members = co.select_cohorts(s).where(F.col("cohort").isin(co.CANDIDATE_COHORTS))
    return (members.join(classified, "image_index")
            .groupBy(F.col("cohort").alias("true_cohort"), "predicted").agg(F.count(F.lit(1)).alias("n")))


def approx_cohort_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of pooled in-band intensity per cohort.

    They are computed exactly from the pooled histogram (at most 229 rows per
    cohort), which meets any rank-error bound.
    """
    hist = cohort_intensity_histogram(spark, data_dir)
    return px.weighted_quantiles(hist, [0.25, 0.5, 0.75]).select("cohort", "q", "intensity", "n")


def run_cohort_intensity_study(studies_df: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Writes the pooled histogram (histogram/) and missing files per cohort
    (missing_files/); returns one summary row per cohort of the eight."""
    spark = studies_df.sparkSession
    members = co.select_cohorts(studies_df)
    imgs = study_images(studies_df, files)
    mi = members.join(imgs, "image_index")
    mi.write.mode("errorifexists").parquet(f"{out_dir}/member_images")
    mi = spark.read.parquet(f"{out_dir}/member_images")
    hist = _histogram(mi)
    hist.write.mode("errorifexists").parquet(f"{out_dir}/histogram")
    hist = spark.read.parquet(f"{out_dir}/histogram")
    mi.where(F.col("path").isNull()).select("cohort", "image_index").write.mode("errorifexists").parquet(
        f"{out_dir}/missing_files")
    counts = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    per = mi.groupBy("cohort").agg(
        F.count_if(F.col("path").isNull()).alias("missing_files"),
        F.count_if(F.col("path").isNotNull() & F.col("counts").isNull()).alias("unreadable"),
        F.count_if(F.col("counts").isNotNull()).alias("images"))
    modes = px.pooled_mode(hist).select("cohort", "mode", "pixels")
    all_cohorts = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in co.COHORTS])).alias("cohort"))
    return (all_cohorts.join(counts, "cohort", "left").join(per, "cohort", "left").join(modes, "cohort", "left")
            .select("cohort", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ["members", "missing_files", "unreadable", "images", "pixels"]],
                    F.col("mode").cast("int")))


def cohort_intensity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pixel job: cohorts, linked and decoded images, pooled histogram and modes."""
    return run_cohort_intensity_study(studies(spark, data_dir), png_files(spark, data_dir),
                                      job_dir(spark, "cohort_intensity_study"))


def cohort_intensity_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the pooled intensity distributions of every two cohorts lie."""
    return histogram_distances(cohort_intensity_histogram(spark, data_dir))


def histogram_distances(histogram: DataFrame) -> DataFrame:
    """Per pair of cohorts, the summed and the largest gap between their cumulative intensity shares.

    The sum is the least mean change of intensity that turns one distribution
    into the other.  Works on one row per cohort and in-band intensity.
    """
    cohort = Window.partitionBy("cohort")
    values = F.explode(F.sequence(F.lit(px.BAND_LOW + 1), F.lit(px.BAND_HIGH - 1))).alias("intensity")
    grid = histogram.select("cohort").distinct().select("cohort", values)
    shares = cut_lineage(grid.join(histogram, ["cohort", "intensity"], "left").select(
        "cohort", "intensity", (F.coalesce(F.sum("n").over(cohort.orderBy("intensity")), F.lit(0))
                                / F.sum("n").over(cohort)).alias("share")))
    first = shares.select(F.col("cohort").alias("cohort_a"), "intensity", F.col("share").alias("a"))
    second = shares.select(F.col("cohort").alias("cohort_b"), "intensity", F.col("share").alias("b"))
    gap = F.abs(F.col("a") - F.col("b"))
    return (first.join(second, "intensity").where("cohort_a < cohort_b").groupBy("cohort_a", "cohort_b")
            .agg(F.sum(gap).alias("distance"), F.max(gap).alias("max_gap")))
