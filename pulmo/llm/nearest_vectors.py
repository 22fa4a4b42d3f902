"""Nearest vectors by cosine with multiprobe p-stable hashing and exact reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulmo.llm.tables import write_once

# Vectors, or queries, that meet in one task.
BLOCK = 8_192
# Queries compared at once.
ROWS = 256
CELLS = 4


@dataclass(frozen=True)
class ProbePlan:
    """``tables`` hash tables of ``projections`` each; ``success`` is the share of neighbours to reach in each.

    ``near`` is the cosine for which the success of a bucket is estimated: a
    neighbour at that cosine falls into it with the estimated chance.
    """

    tables: int = 2
    projections: int = 6
    width: float = 1.0
    success: float = 0.85
    near: float = 0.4
    seed: int = 5


class StableHash:
    """Gaussian projections of unit vectors, cut at equal steps from a random offset.

    Each projection has four intervals, the outer two open, so a table has
    ``4 ** projections`` buckets at most, however many vectors it holds.
    """

    def __init__(self, plan: ProbePlan, table: int, dimension: int):
        draw = np.random.default_rng([plan.seed, table])
        self.plan = plan
        self.directions = draw.standard_normal((dimension, plan.projections))
        shift = draw.uniform(-0.5, 0.5, plan.projections) * plan.width
        self.cuts = shift[:, None] + plan.width * np.arange(-1, 2)
        self._radix = CELLS ** np.arange(plan.projections)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        places = unit @ self.directions
        return (places[:, :, None] >= self.cuts).sum(axis=2) @ self._radix

    def visits(self, unit: np.ndarray) -> np.ndarray:
        """Which buckets each query visits: the likeliest first until their chances sum to ``success``."""
        near = self.plan.near
        spread = math.sqrt(1 - near * near)
        edges = (self.cuts[None] - near * (unit @ self.directions)[:, :, None]) / spread
        below = 0.5 * (1 + np.vectorize(math.erf)(edges / math.sqrt(2)))
        ends = np.ones((*below.shape[:2], 1))
        chance = np.diff(np.concatenate([0 * ends, below, ends], axis=2), axis=2)
        bucket = np.arange(CELLS ** self.plan.projections)
        total = np.ones((len(unit), len(bucket)))
        for i, step in enumerate(self._radix):
            total *= chance[:, i, (bucket // step) % CELLS]
        order = np.argsort(-total, axis=1, kind="stable")
        ranked = np.take_along_axis(total, order, axis=1)
        wanted = np.cumsum(ranked, axis=1) - ranked < self.plan.success
        visited = np.zeros(total.shape, bool)
        np.put_along_axis(visited, order, wanted, axis=1)
        return visited


def _units(stacked: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that squares neither overflow nor vanish."""
    scaled = stacked / np.abs(stacked).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they are computed."""
    dots = (many * one).sum(axis=1)
    return dots / (np.sqrt((one * one).sum()) * np.sqrt((many * many).sum(axis=1)))


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector has the given length, finite components only and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


class _Layout:
    """Which blocks hold the vectors of each bucket.

    Buckets of a table fill blocks of about BLOCK vectors in turn.  A bucket
    with more, such as one of many copies, is spread over blocks of its own.
    """

    def __init__(self, counts: np.ndarray):
        self.first, self.parts = np.zeros(counts.shape, np.int64), np.maximum(-(-counts // BLOCK), 1)
        block = 0
        for table, row in enumerate(counts):
            held = 0
            for bucket, n in enumerate(row):
                if held and held + n > BLOCK:
                    block, held = block + 1, 0
                self.first[table, bucket] = block
                if self.parts[table, bucket] > 1:
                    block, held = block + int(self.parts[table, bucket]), 0
                else:
                    held += int(n)
            block += 1
        self.filled = counts > 0

    def blocks_of(self, table: int, buckets: np.ndarray) -> np.ndarray:
        """All blocks that hold vectors of the given buckets."""
        buckets = buckets[self.filled[table, buckets]]
        first, parts = self.first[table, buckets], self.parts[table, buckets]
        whole = np.repeat(first, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        return np.unique(whole)


def _probe(queries: DataFrame, rows: DataFrame, k: int, hashes: list[StableHash]) -> DataFrame:
    """The ``k`` nearest candidates of each query in each block that it visits."""
    kind = rows.schema["id"].dataType.simpleString()
    vector = rows.schema["vector"].dataType.simpleString()

    def bucketed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _units(_stacked(batch["vector"]))
                for table, hashed in enumerate(hashes):
                    yield batch.assign(table=table, bucket=hashed.buckets(units))

    placed = rows.mapInPandas(bucketed, f"id {kind}, vector {vector}, table int, bucket int")
    counts = np.zeros((len(hashes), CELLS ** hashes[0].plan.projections), np.int64)
    for row in placed.groupBy("table", "bucket").count().collect():
        counts[row["table"], row["bucket"]] = row["count"]
    layout = _Layout(counts)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.iloc[start:start + ROWS]
                units = _units(_stacked(some["vector"]))
                for table, hashed in enumerate(hashes):
                    blocks = [layout.blocks_of(table, np.flatnonzero(v)) for v in hashed.visits(units)]
                    yield some.assign(table=table, block=blocks).explode("block").dropna(subset="block").astype(
                        {"block": "int64"})

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table, bucket = batch["table"].to_numpy(), batch["bucket"].to_numpy()
            part = batch["part"].to_numpy() % layout.parts[table, bucket]
            yield batch.assign(block=layout.first[table, bucket] + part).drop(columns="part")

    def nearest(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(asked) and len(held):
            hashed = hashes[int(held["table"].iloc[0])]
            ids, vectors, bucket = held["id"].to_numpy(), _stacked(held["vector"]), held["bucket"].to_numpy()
            units = _units(vectors)
            for start in range(0, len(asked), ROWS):
                some = asked.iloc[start:start + ROWS]
                originals = _stacked(some["vector"])
                own = _units(originals)
                for query, original, unit, visited in zip(some["id"], originals, own, hashed.visits(own)):
                    candidates = np.flatnonzero(visited[bucket] & (ids != query))
                    if not len(candidates):
                        continue
                    score = units[candidates] @ unit
                    if len(score) > k:
                        # Rounding may part equal scores: all that tie with the last are kept.
                        candidates = candidates[score >= np.partition(score, -k)[-k] - 1e-9]
                    exact = cosines(original, vectors[candidates])
                    order = np.lexsort((ids[candidates], -exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[candidates][order], "score": exact[order]}))
        return pd.concat(found[1:] or found)

    # Queries of one block meet its vectors in groups, so neither side of a task grows with the tables.
    groups = max(1, -(-queries.count() // BLOCK))
    left = (queries.mapInPandas(sent, f"id {kind}, vector {vector}, table int, block long")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    right = (placed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(2**31 - 1)))
             .mapInPandas(filed, f"id {kind}, vector {vector}, table int, bucket int, block long")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    return (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
            .applyInPandas(nearest, f"query_id {kind}, id {kind}, score double"))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding", plan: ProbePlan | None = None) -> DataFrame:
    """The ``k`` rows nearest by cosine to each row that ``queries`` selects, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; equal
    scores go by the smaller ``key``.  Vectors that are null, zero, of another
    length than most, or hold a null or non-finite component take no part,
    and neither do rows without a ``key``.

    Each table visits the buckets in which a neighbour most likely lies.  The
    candidates of all tables are ranked by their exact cosine.  A query that
    meets fewer than ``k`` of them visits every bucket of one table instead.
    """
    plan = plan or ProbePlan()
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    most = lengths.orderBy(F.col("count").desc(), "n").first()
    dimension = most["n"] if most else 1
    rows = write_once(vectors.where(usable(F.col(vector), dimension) & F.col(key).isNotNull())
                      .select(F.col(key).alias("id"), F.col(vector).alias("vector"), queries.alias("asks")))
    asked, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    found = _probe(asked, rows, k, [StableHash(plan, t, dimension) for t in range(plan.tables)])
    found = write_once(found.distinct())
    # Every bucket in one table: all vectors are candidates.
    enough = F.lit(min(k, max(rows.count() - 1, 0)))
    short = (asked.join(found.groupBy("query_id").count(), F.col("id") == F.col("query_id"), "left")
             .where(F.coalesce("count", F.lit(0)) < enough).select("id", "vector"))
    if not short.isEmpty():
        whole = StableHash(replace(plan, success=math.inf), 0, dimension)
        found = found.union(_probe(short, rows, k, [whole])).distinct()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
