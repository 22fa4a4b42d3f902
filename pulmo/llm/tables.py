"""Shared table steps: one-time writes, gapless global ranks, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulmo.session import checkpoint_root

# monotonically_increasing_id() keeps the partition above this bit and the row below it.
ROW_BITS = 33


def write_once(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder below ``spark.checkpoint.dir`` and reads it back.

    The table is computed once, its files outlive a lost executor, and later
    jobs start from them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/pulmo/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_rank(df: DataFrame, order: list, rank: str = "rank") -> DataFrame:
    """Adds a gapless long ``rank`` from 0 in the given global order.

    The rows are sorted by range once and written with their place in their
    partition; the number of rows before each partition, a table of one row per
    partition, then completes the rank.  No task sees more than its own range.
    Rows equal in every order column are ranked in either order.
    """
    placed = write_once(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_place", ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    offsets = write_once(counts.select("_part", before.alias("_before")))
    in_part = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(rank, F.col("_before") + in_part).drop("_part", "_before", "_place"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges (a long, b long)`` as ``(node, component)``.

    ``component`` is the smallest node reachable.  Alternates large-star and
    small-star steps: every step moves links towards the smallest neighbour,
    until each node of a component links to its smallest node and nothing else.
    Both steps are a minimum per node, combined before the shuffle, joined back.
    Each pass is written, so lineage stays short.
    """
    edges = write_once(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct())
    while not _are_stars(edges):
        # Large star: larger neighbours of a node move to its smallest neighbour, or to itself.
        low = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), "m")
        large = edges.join(low, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()
        # Small star: smaller neighbours of a node move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        edges = write_once(moved.distinct())
    linked = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return linked.union(roots)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, which links to none."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())
