"""Pixel-intensity analytics over per-image intensity counts.

Images arrive as ``counts``: an array of 256 counts, position i + 1 holding
intensity i.  Per-image statistics are array expressions on that row; pooled
statistics explode the counts and aggregate partially in every task, so the
pixel pool of a cohort is never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The analysis keeps intensities strictly between these bounds (21 to 249).
BAND_LOW = 20
BAND_HIGH = 250


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + x)


def band(counts: Column, low: int = BAND_LOW, high: int = BAND_HIGH) -> Column:
    """Counts of intensities low+1 .. high-1, in intensity order."""
    return F.slice(counts, low + 2, high - low - 1)


def intensity_rows(images: DataFrame, keys=("path",)) -> DataFrame:
    """One row per (image, intensity) that occurs, with its count n."""
    keys = list(keys)
    return (images.select(*keys, F.posexplode("counts").alias("intensity", "n"))
            .where(F.col("n") > 0).select(*keys, F.col("intensity").cast("int"), F.col("n").cast("bigint")))


def mask_counts(images: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH) -> DataFrame:
    """Total, in-band, dark (<= low) and bright (>= high) pixel counts per image."""
    c = F.col("counts")
    return images.select("path", _sum(c).alias("total"), _sum(band(c, low, high)).alias("kept"),
                         _sum(F.slice(c, 1, low + 1)).alias("dark"),
                         _sum(F.slice(c, high + 1, 256 - high)).alias("bright"))


def image_stats(images: DataFrame) -> DataFrame:
    """Pixel count, mean and population standard deviation per image.

    Sums of intensities and squared intensities are exact integers; the
    variance is (n * s2 - s1^2) / n^2, formed from them at the end.
    """
    c = F.col("counts")
    idx = F.sequence(F.lit(0), F.lit(255))
    s1 = F.aggregate(F.zip_with(c, idx, lambda n, i: n * i), F.lit(0).cast("bigint"), lambda a, x: a + x)
    s2 = F.aggregate(F.zip_with(c, idx, lambda n, i: n * i * i), F.lit(0).cast("bigint"), lambda a, x: a + x)
    n = _sum(c)
    var = (n * s2 - s1 * s1).cast("double") / (n.cast("double") * n.cast("double"))
    return images.select("path", n.alias("pixels"), (s1 / n).alias("mean"),
                         F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))


def image_mode(images: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH) -> DataFrame:
    """Most frequent in-band intensity (smallest among equals) and its count; null if none."""
    b = band(F.col("counts"), low, high)
    top = F.array_max(b)
    mode = F.when(top > 0, F.array_position(b, top) + low).cast("int")
    return images.select("path", "image_index", mode.alias("mode"),
                         F.when(top > 0, top).cast("bigint").alias("mode_count"))


def pooled_histogram(member_images: DataFrame, group: str = "cohort", low: int = BAND_LOW,
                     high: int = BAND_HIGH) -> DataFrame:
    """In-band intensity counts summed over each group's images; zero counts left out."""
    rows = member_images.select(group, F.posexplode(band(F.col("counts"), low, high)).alias("_i", "n"))
    return (rows.where(F.col("n") > 0).groupBy(group, (F.col("_i") + low + 1).cast("int").alias("intensity"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def pooled_mode(histogram: DataFrame, group: str = "cohort") -> DataFrame:
    """Per group: the intensity with the largest count (smallest among equals), its count, total."""
    return histogram.groupBy(group).agg(
        (-F.max(F.struct(F.col("n").alias("n"), (-F.col("intensity")).alias("neg")))
         .getField("neg")).cast("int").alias("mode"),
        F.max("n").alias("mode_count"), F.sum("n").cast("bigint").alias("pixels"))


def weighted_quantiles(histogram: DataFrame, probs, group: str = "cohort", value: str = "intensity",
                       weight: str = "n") -> DataFrame:
    """Exact lower quantiles of a weighted histogram: the smallest value whose
    cumulative weight reaches q * total.  Each group has at most 256 rows, so
    the running sum is a cheap window per group."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (histogram.withColumn("_cum", F.sum(weight).over(w))
         .withColumn("_tot", F.sum(weight).over(Window.partitionBy(group))))
    qs = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    hq = h.select(group, value, "_cum", "_tot", qs)
    return (hq.where(F.col("_cum") >= F.col("q") * F.col("_tot"))
            .groupBy(group, "q").agg(F.min(value).alias(value), F.first("_tot").cast("bigint").alias("n")))


def nearest_mode(image_modes: DataFrame, candidates) -> DataFrame:
    """Nearest candidate mode for each image mode; earlier candidates win ties.

    ``candidates`` is a short list of (name, mode) pairs in priority order (one
    per cohort), so the comparison is one array expression per row.
    """
    if not candidates:
        return image_modes.select("image_index", F.col("mode").alias("image_mode"),
                                  F.lit(None).cast("string").alias("predicted"),
                                  F.lit(None).cast("int").alias("distance")).limit(0)
    arr = F.array(*[F.struct(F.abs(F.col("mode") - F.lit(int(m))).alias("d"), F.lit(i).alias("p"),
                             F.lit(name).alias("c")) for i, (name, m) in enumerate(candidates)])
    best = F.array_min(arr)
    return image_modes.select("image_index", F.col("mode").alias("image_mode"),
                              best.getField("c").alias("predicted"), best.getField("d").cast("int").alias("distance"))
