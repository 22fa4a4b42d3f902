"""Hard negatives of labelled vectors, read from blocks along a Hilbert curve that zone maps choose."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulmo.llm.hilbert_shards import hilbert_index, quantised
from pulmo.llm.tables import with_rank, write_once

# Rows of a block are 2 ** BLOCK_BITS at most.
BLOCK_BITS = 8
# The curve runs through this many components, those that vary most.
DIMENSIONS = 4
# Anchors that one task holds, and the number of tasks among which the blocks they read are dealt.
PART, SHELVES = 16_384, 8
# Scores computed at once.
CELLS = 1 << 20
FURTHEST = 2**63 - 1


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two tables of whole numbers, in floating point where that is exact."""
    most = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if most < 2**53:
        return (one.astype(np.float64) @ other.T.astype(np.float64)).astype(np.int64)
    return one @ other.T


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(above, low) + products(below, high), products(above, high) + products(below, low)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def whole_vectors(vectors: DataFrame, asks: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """The rows that take part: ``id``, ``label``, ``asks`` and the components as whole numbers, ``v``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("v"))
    return rows.withColumn("v", F.concat("v", zeros))


def along_curve(rows: DataFrame) -> DataFrame:
    """Writes the rows by label and then along a Hilbert curve, and numbers their blocks."""
    first = rows.select(F.size("v")).first()
    components = range(first[0] if first else 0)
    spread = rows.agg(*[F.var_pop(F.get("v", F.lit(i))) for i in components]).first() if components else ()
    widest = sorted(components, key=lambda i: (-spread[i], i))[:DIMENSIONS]
    names = [f"axis{i}" for i in widest]
    placed = rows.select("*", *[F.get("v", F.lit(i)).alias(name) for i, name in zip(widest, names)])
    curve = hilbert_index(quantised(placed, names, 4), 4) if names else F.lit(0)
    block = F.shiftrightunsigned(F.monotonically_increasing_id(), BLOCK_BITS)
    ordered = placed.withColumn("curve", curve).drop(*names).orderBy("label", "curve", "id")
    return write_once(ordered.withColumn("block", block).drop("curve"))


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least and greatest label and components of each stretch of rows of one block."""
    for batch in batches:
        if batch.num_rows:
            block, label = _numbers(batch, "block", "label")
            v = _matrix(batch.column("v"))
            starts = np.append(0, np.flatnonzero(np.diff(block)) + 1)
            low, high = np.minimum.reduceat(v, starts), np.maximum.reduceat(v, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[starts]), pa.array(np.minimum.reduceat(label, starts)),
                 pa.array(np.maximum.reduceat(label, starts)), pa.array(list(low)), pa.array(list(high))],
                names=["block", "first", "last", "low", "high"])


def _meet(asked: DataFrame, others: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Applies ``work(anchors, batches of others)`` where the anchors of a part meet the ``others`` sent to it.

    The others are dealt among SHELVES tasks by their block and stream past the
    anchors, so a task holds no more than the anchors of one part.
    """
    shelf = F.pmod(F.xxhash64("block"), F.lit(SHELVES))
    left, right = F.struct(*asked.columns), F.struct(*others.columns)
    parts = asked.agg(F.max("part")).first()[0] or 0
    mine = asked.select(F.explode(F.sequence(F.col("part") * SHELVES, F.col("part") * SHELVES + SHELVES - 1)).alias("slot"),
                        left.alias("asked"))
    both = mine.unionByName(others.select((F.col("part") * SHELVES + shelf).alias("slot"), right.alias("other")),
                            allowMissingColumns=True)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            asks = batch.column("asked").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(slot) != 0) | (np.diff(asks) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(slot)]):
                if end > start:
                    rows = batch.column("asked" if asks[start] else "other").slice(start, end - start)
                    yield int(slot[start]), bool(asks[start]), pa.RecordBatch.from_arrays(rows.flatten(), schema=pa.schema(list(rows.type)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, met in groupby(pieces(batches), key=lambda piece: piece[0]):
            anchors = []
            for _, asks, piece in met:
                if asks:
                    anchors.append(piece)
                    continue
                if anchors:
                    yield from work(pa.concat_batches(anchors), chain([piece], (other for _, _, other in met)))
                break

    return (both.repartitionById((parts + 1) * SHELVES, F.col("slot").cast("int"))
            .sortWithinPartitions("slot", F.col("asked").isNull()).mapInArrow(run, schema))


def _choose(asked: pa.RecordBatch, zones: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks in which a score in some anchor's window can lie."""
    part, label, same, least, most = _numbers(asked, "part", "label", "same", "least", "most")
    vectors = _matrix(asked.column("v"))
    for zone in zones:
        block, first, last = _numbers(zone, "block", "first", "last")
        low, high = _matrix(zone.column("low")), _matrix(zone.column("high"))
        needed = np.zeros(len(block), bool)
        step = max(1, CELLS // len(block))
        for at in range(0, len(label), step):
            some = slice(at, at + step)
            own, a, b = label[some, None], *bounds(vectors[some], low, high)
            labelled = np.where(same[some, None], (first <= own) & (own <= last), (first != own) | (last != own))
            needed |= (labelled & (a <= most[some, None]) & (b >= least[some, None])).any(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(needed.sum(), part[0], np.int64)), pa.array(block[needed])],
                                         names=["part", "block"])


def _best(most_rows: int):
    """The highest scores in each anchor's window, at most ``most_rows`` for each."""
    def run(asked: pa.RecordBatch, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place, own, label, same, least, most = _numbers(
            asked, "number", "place", "id", "label", "same", "least", "most")
        # An anchor with several windows is multiplied once.
        _, first, of = np.unique(number, return_index=True, return_inverse=True)
        vectors, least = _matrix(asked.column("v"))[first], least.copy()
        query, score, found = (np.zeros(0, np.int64) for _ in range(3))
        step = max(1, CELLS // len(number))
        for batch in rows:
            ids, labels = _numbers(batch, "id", "label")
            held = _matrix(batch.column("v"))
            for at in range(0, len(ids), step):
                some = slice(at, at + step)
                scores = products(vectors, held[some])[of]
                fits = (scores >= least[:, None]) & (scores <= most[:, None]) & (ids[some] != own[:, None])
                fits &= (labels[some] == label[:, None]) == same[:, None]
                which, row = np.nonzero(fits)
                if not len(which):
                    continue
                query, score = np.append(query, which), np.append(score, scores[which, row])
                found = np.append(found, ids[some][row])
                order = np.lexsort((found, -score, query))
                query, score, found = query[order], score[order], found[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                # From here on a row must reach the last of a full list.
                full = rank == most_rows - 1
                least[query[full]] = score[full]
                query, score, found = (values[rank < most_rows] for values in (query, score, found))
        yield pa.RecordBatch.from_arrays([pa.array(number[query]), pa.array(place[query]), pa.array(found), pa.array(score)],
                                         names=["number", "place", "found", "score"])
    return run


def _search(asked: DataFrame, rows: DataFrame, zones: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows in each window: ``number, place, found, score, rank``."""
    parts = asked.agg(F.max("part")).first()[0] or 0
    each = zones.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts}L)")))
    needed = write_once(_meet(asked, each, _choose, "part long, block long").distinct())
    sent = rows.select("block", "id", "label", "v").join(needed, "block")
    found = _meet(asked, sent, _best(most), "number long, place int, found long, score long")
    order = Window.partitionBy("number", "place").orderBy(F.col("score").desc(), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its positives do.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down.  The positives of an anchor, a row that
    ``anchors`` selects, are the ``positives`` other rows of its label with the
    highest scores.  For each of them, the result lists the ``negatives`` highest
    scores of other labels from ``window[0]`` to ``window[1]`` percent of the
    positive's score: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.  Equal scores go by the smaller key.

    Rows without a key, a label or a vector, or with a component that is null or
    not finite, take no part.  Labels are whole numbers.  Shorter vectors count as
    padded with zeros, and scores must fit 64 bits.  Rows that share a key count
    one by one, but never as others of each other.

    The rows are written in blocks along a Hilbert curve, each label by itself.
    A block's zone map bounds its score with any anchor; only blocks whose bounds
    meet a window of some anchor are read for it.  The search is exact: where
    zone maps exclude little, as with vectors spread over many dimensions, its
    work grows with anchors times rows.
    """
    rows = along_curve(whole_vectors(vectors, anchors, key, label, vector, scale))
    zones = write_once(rows.select("block", "label", "v").mapInArrow(
        _zones, "block long, first long, last long, low array<long>, high array<long>"))
    asked = write_once(with_rank(rows.where("asks").select("id", "label", "v", "block"), ["block", "id"], "number").select(
        "number", "id", "label", "v", F.expr(f"number div {PART}").alias("part")))
    every = asked.select("*", F.lit(0).alias("place"), F.lit(True).alias("same"), F.lit(-FURTHEST).alias("least"),
                         F.lit(FURTHEST).alias("most"))
    near = write_once(_search(every, rows, zones, positives).select(
        "number", F.col("rank").alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))
    # A window below a negative score is empty.
    low, high = window
    windows = write_once(asked.join(near.where("positive_score >= 0"), "number").select(
        *asked.columns, "place", F.lit(False).alias("same"), F.expr(f"(positive_score * {low} + 99) div 100").alias("least"),
        F.expr(f"positive_score * {high} div 100").alias("most")))
    found = _search(windows, rows, zones, negatives)
    return found.join(near, ["number", "place"]).join(asked.select("number", F.col("id").alias("anchor_id")), "number").select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
