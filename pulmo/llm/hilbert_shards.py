"""Shards along a Hilbert curve, so that each file covers a small box of the metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.llm.tables import with_rank, write_once


def text_cuts(df: DataFrame, name: str, cells: int) -> list[str]:
    """The last value of each cell of a text column but the last cell, ``cells - 1`` at most.

    Exact quantiles over all rows.  Rows are counted per value first, so a value
    held by many rows is one row of the sort; the counts are then summed within
    ranges of values, and over the ranges.
    """
    counted = write_once(df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value"))
                         .agg(F.count(F.lit(1)).alias("n")).orderBy("value").withColumn("part", F.spark_partition_id()))
    parts = counted.groupBy("part").agg(F.sum("n").alias("rows")).orderBy("part").collect()
    before = [(row["part"], sum(r["rows"] for r in parts[:i])) for i, row in enumerate(parts)]
    total = max(sum(row["rows"] for row in parts), 1)
    offsets = F.broadcast(df.sparkSession.createDataFrame(before, "part int, before long"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = counted.join(offsets, "part").withColumn("upto", upto)
    # A cell ends with the value whose rows fill it or reach beyond it.
    ends = F.expr(f"upto < {total} and (upto * {cells}) div {total} > ((upto - n) * {cells}) div {total}")
    return sorted((row["value"] for row in placed.where(ends).select("value").collect()), key=str.encode)


def quantised(df: DataFrame, columns: list[str], bits: int, accuracy: int = 10_000) -> list[Column]:
    """Each column as a cell number below ``2 ** bits``, near equal numbers of rows a cell.

    Cut points are quantiles over all rows, approximate for numbers and dates
    and exact for whole texts; nulls fall in cell 0.  Equal values share a cell,
    so a value held by many rows takes up several quantiles.
    """
    numbers, texts = {}, {}
    for name in columns:
        kind = df.schema[name].dataType
        if isinstance(kind, T.StringType):
            texts[name] = text_cuts(df, name, 2**bits)
        elif isinstance(kind, (T.DateType, T.TimestampType)):
            numbers[name] = F.col(name).cast("timestamp").cast("double")
        else:
            numbers[name] = F.col(name).cast("double")
    shares = [i / 2**bits for i in range(1, 2**bits)]
    quantiles = [F.percentile_approx(number, shares, accuracy).alias(name) for name, number in numbers.items()]
    found = df.agg(*quantiles).first() if quantiles else {}
    cells = []
    for name in columns:
        if name in texts:
            passed = [F.col(name) > F.lit(p) for p in texts[name]]
        else:
            passed = [numbers[name] >= p for p in sorted(set(found[name] or []))]
        above = [F.coalesce(p.cast("int"), F.lit(0)) for p in passed]
        cells.append(sum(above[1:], above[0]) if above else F.lit(0))
    return cells


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The place of a cell on the Hilbert curve through a grid of ``2 ** bits`` a side.

    From the highest bit down, the cell's bits name a corner of the current
    cube; its rank on the cube's Gray-code path gives the next digits, and its
    entry corner and direction set the frame of the smaller cube.
    """
    n = len(cells)
    corners = range(2**n)
    rank = [0] * 2**n
    for i in corners:
        rank[i ^ (i >> 1)] = i
    gray = [i ^ (i >> 1) for i in corners]
    entry = [0 if i == 0 else gray[2 * ((i - 1) // 2)] for i in corners]
    trailing = [((~i & (i + 1)).bit_length() - 1) for i in corners]
    turn = [0 if i == 0 else (trailing[i - 1] if i % 2 == 0 else trailing[i]) % n for i in corners]
    full = 2**n - 1

    def rotated(x: Column, left: Column) -> Column:
        """An n-bit number rotated to the left by 0 to n places."""
        wide = x.cast("long") * F.element_at(F.array(*[F.lit(2**i) for i in range(n + 1)]), left + 1)
        return wide.bitwiseAND(full).bitwiseOR(F.floor(wide / 2**n)).cast("int")

    table = lambda values: F.array(*[F.lit(v) for v in values])
    corner = [sum((F.shiftright(c, b).bitwiseAND(1) * 2**j for j, c in enumerate(cells)), F.lit(0))
              for b in reversed(range(bits))]

    def step(state: Column, at: Column) -> Column:
        turned = rotated(at.bitwiseXOR(state.start), n - 1 - state.axis)
        digit = F.element_at(table(rank), turned + 1)
        start = state.start.bitwiseXOR(rotated(F.element_at(table(entry), digit + 1), (state.axis + 1) % n))
        axis = (state.axis + F.element_at(table(turn), digit + 1) + 1) % n
        return F.struct((state.index * 2**n + digit).alias("index"), start.cast("int").alias("start"),
                        axis.cast("int").alias("axis"))

    first = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("start"), F.lit(0).alias("axis"))
    return F.reduce(F.array(*corner), first, step, lambda state: state.index)


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 4) -> DataFrame:
    """Cuts ``df`` into ``shards`` runs of the Hilbert order of its ``dimensions``.

    Adds ``curve`` (the cell's place on the curve), ``shard`` (0 to shards - 1)
    and ``slot`` (gapless from 0 in its shard).  Row counts of shards differ by
    one at most.  Rows of one cell are ordered by ``ties``; repeated rows are
    all kept.  With fewer rows than shards some shards stay empty.  Pass only
    the columns that the result needs: every one of them is sorted.
    """
    placed = df.withColumn("curve", hilbert_index(quantised(df, dimensions, bits), bits))
    ranked = with_rank(placed, ["curve", *ties], "_rank")
    rows = ranked.count()
    # Exact integer division; the first rank of shard s is ceil(s * rows / shards).
    shard = F.expr(f"(_rank * {shards}) div {max(rows, 1)}")
    first = F.expr(f"(((_rank * {shards}) div {max(rows, 1)}) * {rows} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
            .drop("_rank"))
