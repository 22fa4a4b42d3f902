"""Profiles of study tables: counts, ranges, histograms, label statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulmo.functions import labels
from pulmo.session import cut_lineage


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Frequency of each non-null value of each column, ranked largest first.

    All columns are counted in one scan: each row is unpivoted into
    (attribute, value) pairs before a single partial-then-final aggregation.
    Output: attribute, value, n, rank (ties broken by value ascending).
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    counts = (df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
              .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("attribute").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def numeric_histogram(df: DataFrame, value_col: str, bins: int = 10,
                      group_cols=()) -> DataFrame:
    """Equal-width histogram over each group's own [min, max], empty bins included.

    Bin k covers [lower, upper); the last bin also holds the maximum.  A group
    whose values are all equal is binned over [v - 0.5, v + 0.5].  Nulls are
    ignored, and a group without values gives no rows.  Rows are first counted
    by group and value in their tasks; only these counts meet the range table,
    which has one row per group.
    """
    whole = not group_cols
    group_cols = list(group_cols) or ["_all"]
    if whole:
        df = df.withColumn("_all", F.lit(0))
    vals = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where("_v is not null")
            .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_rows")))
    rng = (vals.groupBy(*group_cols).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
           .select(*group_cols,
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi")))
    if whole:
        # One row, whatever the size of the table.
        rng = F.broadcast(rng)
    span = F.col("_hi") - F.col("_lo")
    binned = vals.join(rng, group_cols).select("_rows", *group_cols, F.least(
        F.floor((F.col("_v") - F.col("_lo")) * bins / span) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(*group_cols, "bin").agg(F.sum("_rows").alias("n"))
    grid = rng.select(*group_cols, "_lo", "_hi",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (grid.join(counts, group_cols + ["bin"], "left")
           .select(*group_cols, "bin",
                   (F.col("_lo") + (F.col("bin") - 1) * span / bins).alias("lower"),
                   (F.col("_lo") + F.col("bin") * span / bins).alias("upper"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return out.drop("_all") if whole else out


def ordered_position(df: DataFrame, col: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ascending ``col`` order (values distinct),
    without gathering the table into one task.

    Rows are range-partitioned on ``col`` and written with their partition, so
    that both uses below see the same ranges; each partition's size is counted, the
    sizes (one row per partition) are accumulated and broadcast back, and a row's
    position is its partition's offset plus its row number inside the partition.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(df.repartitionByRange(n, col).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_pid").orderBy(col)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("int"))
            .drop("_pid", "_off"))


def label_vocabulary(studies: DataFrame, labels_col: str = "finding_labels") -> DataFrame:
    """Distinct tokens with their 1-based code-point position and study count."""
    counts = (studies.select(F.explode(F.array_distinct(labels.label_tokens(labels_col))).alias("label"))
              .groupBy("label").agg(F.count(F.lit(1)).alias("studies")))
    return ordered_position(counts, "label").select("label", "position", "studies")


def label_totals(studies: DataFrame, vocabulary=None, labels_col: str = "finding_labels") -> DataFrame:
    """Studies carrying each vocabulary label; 0 for labels no study carries."""
    vocab = list(vocabulary or labels.VOCABULARY)
    spark = studies.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in vocab])).alias("label"))
    counts = (studies.select(F.explode(F.array_distinct(labels.label_tokens(labels_col))).alias("label"))
              .join(F.broadcast(wanted), "label", "left_semi")
              .groupBy("label").agg(F.count(F.lit(1)).alias("studies")))
    return (wanted.join(counts, "label", "left")
            .select("label", F.coalesce("studies", F.lit(0)).cast("bigint").alias("studies")))


def label_pairs(tokens: Column) -> Column:
    """All unordered pairs (a < b) of a study's distinct sorted tokens."""
    toks = F.sort_array(F.array_distinct(tokens))
    return F.flatten(F.transform(toks, lambda a, i: F.transform(
        F.slice(toks, i + 2, F.size(toks)), lambda b: F.struct(a.alias("label_a"), b.alias("label_b")))))


def label_cooccurrence(studies: DataFrame, labels_col: str = "finding_labels") -> DataFrame:
    """Studies in which each unordered pair of distinct labels occurs together."""
    return (studies.select(F.explode(label_pairs(labels.label_tokens(labels_col))).alias("p"))
            .select("p.*").groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("studies")))


def approx_quantiles(df: DataFrame, value_col: str, group_col: str, probs,
                     all_label: str = "all", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group and over all rows, with exact group sizes.

    Each row is counted under its own group and under ``all_label`` in one
    aggregation; ``percentile_approx`` keeps a mergeable sketch per task, so a
    large group is summarised map-side.  Rank error is at most 1/accuracy.
    """
    probs = [float(p) for p in probs]
    keyed = df.select(F.explode(F.array(F.col(group_col).cast("string"), F.lit(all_label))).alias("_g"),
                      F.col(value_col).alias("_v")).where("_g is not null and _v is not null")
    agg = keyed.groupBy("_g").agg(
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_qs"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("_g").alias(group_col), F.posexplode("_qs").alias("_i", "_q"), "n").select(
        group_col, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("q"),
        F.col("_q").alias(value_col), "n")


def approx_distinct_by_label(df: DataFrame, id_col: str = "patient_id",
                             labels_col: str = "finding_labels", rsd: float = 0.01,
                             exact_below: int = 1000) -> DataFrame:
    """Distinct ids per label by HyperLogLog, made exact for small labels.

    Labels whose estimate is under ``exact_below`` are recounted exactly from the
    distinct (label, id) pairs of those labels only; the list of such labels is
    broadcast if Spark finds it small.  ``studies_rows`` is exact.
    """
    pairs = df.select(F.explode(F.array_distinct(labels.label_tokens(labels_col))).alias("label"), id_col)
    est = pairs.groupBy("label").agg(
        F.approx_count_distinct(id_col, rsd).alias("_est"), F.count(F.lit(1)).alias("studies_rows"))
    small = est.where(F.col("_est") < exact_below).select("label")
    exact = (pairs.join(small, "label", "left_semi").distinct()
             .groupBy("label").agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, "label", "left")
            .select("label", F.coalesce("_exact", "_est").cast("bigint").alias("patients"),
                    F.col("studies_rows").cast("bigint")))
