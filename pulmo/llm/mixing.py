"""Mixes sources to target shares by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulmo.llm.tables import with_rank, write_once

# Offsets tried for each source.
OFFSETS = 32


def word_count(text: str) -> Column:
    """Number of runs of characters other than space, tab, \\n, \\v, \\f and \\r; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_targets(sources: DataFrame, limit: int) -> DataFrame:
    """Shares the total of ``source_size`` by ``weight``; adds ``target`` and ``rate``.

    No target exceeds ``limit`` times its source's size: the excess goes to the
    other sources by weight until none is above.  ``rate`` is the expected
    number of copies of a document of the source.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * limit
    level = 0.0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        left, weights = sources.agg(F.lit(total) - F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                    F.sum(F.when(~full, F.col("weight")))).first()
        raised = float(left) / float(weights) if weights else level
        if raised <= level:
            break
        level = raised
    share = F.col("weight") * F.lit(level)
    return (sources.withColumn("target", F.when(full, most.cast("double")).otherwise(share))
            .withColumn("rate", F.when(F.col("source_size") == 0, 0.0).when(full, float(limit))
                        .otherwise(share / F.col("source_size"))))


def mix_sources(docs: DataFrame, source: str, size: str, ties: list[str], weights: tuple[int, ...] = (5, 2, 1),
                limit: int = 3, seed: int = 7) -> DataFrame:
    """How many copies of each document a mix takes, sources weighing ``weights`` in turn.

    Sources are taken in code-point order, null last, as one source.  Within a
    source the documents lie in order of size, then of a seeded hash of
    ``ties``; the expected copies up to each document are summed, one random
    offset is added, and a document is taken once for every whole number that
    its own share crosses.  A larger offset takes smaller neighbours, so of
    ``OFFSETS`` offsets, evenly spaced from a random one, each source uses the
    one whose words come nearest its target.  Adds ``source_size``, ``target``
    and ``copies`` (0 to ``limit``), in place of columns of these names.  The
    same rows and seed give the same mix; a source without words takes no
    document.
    """
    shuffled = F.xxhash64(F.lit(seed), *ties)
    ranked = with_rank(docs, [F.col(source).asc_nulls_last(), size, shuffled, *ties], "_rank")
    sources = write_once(ranked.groupBy(source).agg(F.sum(size).alias("source_size"), F.min("_rank").alias("_first")))
    turn = F.expr(f"_turn % {len(weights)}").cast("int") + 1
    weighed = with_rank(sources, ["_first"], "_turn").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(2**20)) / 2**20
    rates = (shared_targets(write_once(weighed), limit).withColumn("_offset", offset)
             .select(F.col(source).alias("_source"), "source_size", "target", F.col("rate").alias("_rate"), "_first",
                     "_offset"))
    before = F.col("_rank") - F.col("_first")

    def copies(start: Column) -> Column:
        return F.floor(F.col("_rate") * (before + 1) + start) - F.floor(F.col("_rate") * before + start)

    plain, same = ranked.drop("source_size", "target"), F.col(source).eqNullSafe(F.col("_source"))
    starts = [F.pmod(F.col("_offset") + i / OFFSETS, F.lit(1.0)) for i in range(OFFSETS)]
    misses = [F.struct(F.abs(F.sum(F.col(size) * copies(start)) - F.col("target")).alias("miss"), start.alias("start"))
              for start in starts]
    nearest = write_once(plain.join(rates, same).groupBy(*rates.columns).agg(F.least(*misses)["start"].alias("_start")))
    return (plain.join(nearest, same).withColumn("copies", copies(F.col("_start")))
            .drop("_source", "_rate", "_first", "_offset", "_start", "_rank"))
