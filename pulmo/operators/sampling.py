"""Seeded, exact-size sampling: stratified splits, class balancing, batches.

Every draw orders rows by ``portable_hash(seed, key)`` (ties by key), so the
chosen rows depend only on the seed and the data, never on partitioning.

Exact quotas need a rank inside each stratum.  A window over a whole stratum
would run in one task, so ranks are built in two levels: rows fall into one of
``RANK_BUCKETS`` hash-range buckets; bucket sizes are counted and accumulated
on the small (stratum, bucket) table, which is broadcast back; each row's rank
is its bucket's offset plus its row number inside the bucket.  The broadcast
table has at most strata x buckets rows, a bound known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulmo.functions.hashing import HASH_BITS, portable_hash

RANK_BUCKETS = 4096


def bucketed(df: DataFrame, strata, seed: str, key: str, buckets: int = RANK_BUCKETS):
    """Rows with their hash (``_h``) and bucket (``_b``), and the (stratum, bucket) size table."""
    strata = list(strata)
    h = portable_hash(seed, key)
    d = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") * buckets / float(2 ** HASH_BITS)).cast("int"))
    sizes = d.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    return d, sizes


def rank_in_buckets(d: DataFrame, sizes: DataFrame, strata, key: str, out: str = "rank") -> DataFrame:
    """Rank within each stratum: the bucket's offset plus the row number inside the bucket."""
    strata = list(strata)
    w = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*strata, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    return (d.join(F.broadcast(offsets), strata + ["_b"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("bigint"))
            .drop("_h", "_b", "_off"))


def hash_rank(df: DataFrame, strata, seed: str, key: str, out: str = "rank",
              buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds the 1-based rank of each row within its stratum by (hash, key)."""
    d, sizes = bucketed(df, strata, seed, key, buckets)
    return rank_in_buckets(d, sizes, strata, key, out)


def largest_remainder_quotas(class_counts: DataFrame, class_col: str, num: int = 1, den: int = 5) -> DataFrame:
    """Validation quota per class for a num/den share, kept exact in integers.

    The total is ceil(num/den * n); each class first gets floor(num/den * n_c)
    and the rest go one each to the classes with the largest remainder, ties to
    the larger class, then to the smaller class value.  ``class_counts`` has one
    row per class (class_col, n_c), so every window here is over a few rows.
    """
    all_rows = Window.partitionBy()
    c = (class_counts.withColumn("_base", F.floor(F.col("n_c") * num / den).cast("bigint"))
         .withColumn("_rem", (F.col("n_c") * num) % den)
         .withColumn("_total", F.sum("n_c").over(all_rows))
         .withColumn("_target", F.floor((F.col("_total") * num + den - 1) / den).cast("bigint"))
         .withColumn("_left", F.col("_target") - F.sum("_base").over(all_rows)))
    order = Window.orderBy(F.desc("_rem"), F.desc("n_c"), F.asc(class_col))
    return c.select(class_col, "n_c", (F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1)
                                       .otherwise(0)).alias("quota"))


def stratified_split(df: DataFrame, class_col: str, key: str, seed, num: int = 1, den: int = 5) -> DataFrame:
    """Adds ``split``: 'val' for each class's first quota rows by hash, else 'train'."""
    d, sizes = bucketed(df, [class_col], f"{seed}/split", key)
    counts = sizes.groupBy(class_col).agg(F.sum("_n").alias("n_c"))
    quotas = largest_remainder_quotas(counts, class_col, num, den).select(class_col, "quota")
    ranked = rank_in_buckets(d, sizes, [class_col], key, "_rank")
    return (ranked.join(F.broadcast(quotas), class_col)
            .withColumn("split", F.when(F.col("_rank") <= F.col("quota"), "val").otherwise("train"))
            .drop("_rank", "quota"))


def extend_split(df: DataFrame, class_col: str, key: str, seed, previous: str = "previous_split", num: int = 1,
                 den: int = 5) -> DataFrame:
    """Adds ``split``: rows with a ``previous`` side keep it, new ones bring each class back to its share.

    Of the new rows of a class, as many go to 'val' as it lacks of the quota that
    ``stratified_split`` would set for all rows, the first by hash.  Without any
    previous side this is ``stratified_split``.
    """
    is_new = F.col(previous).isNull()
    counts = df.groupBy(class_col).agg(F.count("*").alias("n_c"), F.count_if(F.col(previous) == "val").alias("_held"))
    lacking = (largest_remainder_quotas(counts, class_col, num, den).join(counts.select(class_col, "_held"), class_col)
               .select(class_col, (F.col("quota") - F.col("_held")).alias("_lacking")))
    placed = (hash_rank(df.where(is_new), [class_col], f"{seed}/split", key, "_rank").join(F.broadcast(lacking), class_col)
              .withColumn("split", F.when(F.col("_rank") <= F.col("_lacking"), "val").otherwise("train")).drop("_rank", "_lacking"))
    return df.where(~is_new).withColumn("split", F.col(previous)).unionByName(placed)


def balance_classes(df: DataFrame, seed, key: str = "image_index", split_col: str = "split",
                    target_col: str = "target", ratios=None) -> DataFrame:
    """All positives, and min(negatives, k * positives) seeded negatives per split.

    ``ratios`` maps split to k; the default is 1 for 'train' and 4 for 'val'.
    """
    ratios = ratios or {"train": 1, "val": 4}
    k = F.element_at(F.create_map(*[x for s, r in ratios.items() for x in (F.lit(s), F.lit(int(r)))]),
                     F.col(split_col))
    pos = df.groupBy(split_col).agg(F.count_if(F.col(target_col) == 1).alias("_pos"))
    negatives = hash_rank(df.where(F.col(target_col) == 0), [split_col], f"{seed}/balance", key, "_rank")
    kept_neg = (negatives.join(F.broadcast(pos), split_col)
                .where(F.col("_rank") <= k * F.col("_pos")).drop("_rank", "_pos"))
    return df.where(F.col(target_col) == 1).unionByName(kept_neg)


def random_rows(df: DataFrame, n: int, seed, key: str) -> DataFrame:
    """Exactly min(n, rows) rows, the n smallest by (hash, key); a bounded top-n."""
    return (df.withColumn("_h", portable_hash(f"{seed}/rows", key))
            .orderBy("_h", key).limit(int(n)).drop("_h"))


def assign_batches(df: DataFrame, seed, key: str, epochs: int = 10, batch_size: int = 32) -> DataFrame:
    """Each row once per epoch, shuffled by a per-epoch seed into batches of ``batch_size``."""
    e = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
    e = e.withColumn("_seed_key", F.concat(F.col("epoch").cast("string"), F.lit(":"), F.col(key)))
    ranked = hash_rank(e, ["epoch"], f"{seed}/batch", "_seed_key", "_rank")
    return ranked.withColumn("batch_id", F.floor((F.col("_rank") - 1) / int(batch_size)).cast("int")).drop(
        "_rank", "_seed_key")
