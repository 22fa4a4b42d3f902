"""Exact Jaccard join of word shingles with PartEnum signatures."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulmo.llm.tables import components, write_once
from pulmo.llm.text import U64, mix, shingles, utf8

# Up to this many differing features, the whole set is one partition.
FEW = 5
# Ways in which the features of a set are dealt to partitions, one after the other, until few parts are empty.
DEALS = 6
# From this percentage on, sets have features enough to leave few parts empty; below, the first deal is the last.
DENSE = 80
# Signatures of this many rows are combined in a task before the shuffle.
COMBINED = 1 << 18
# About so many signatures make a bucket, which meets in one task; of each, this many bytes are told apart there.
GATHERED, TOLD = 1 << 20, 6
# Sets compared at once in one task, per side.
SIDE = 1024
# Features counted at once when sets are compared.
COLUMNS = 4096
# Sets of SMALL features or more that agree in fewer of the POINTS of their sketches are not compared.
POINTS, AGREE, SMALL = 64, 22, 32
BUCKETS = 64
_AROUND = np.arange(POINTS, dtype=U64) * U64(2**64 // POINTS)


class PartEnum:
    """Signatures such that any two sets of sufficient Jaccard likeness share one.

    ``percent`` is the least likeness.  Sizes are cut into bands in which the
    smallest set can still match the largest.  In a band, matching sets differ
    in at most ``k`` features.  The feature domain is hashed into partitions of
    two parts each, so many that one partition holds at most one difference:
    one of its parts is then equal, and each part is a signature.  Small sets
    use one partition and leave out any ``k`` parts.

    Empty parts are no signatures, so sets without a common feature do not meet.
    Some spare partitions make up for them: a set with no more partitions with
    empty parts than spares meets all its matches by its other parts.  A set
    with more also signs the next of DEALS, in which features are dealt anew
    and, where there are many partitions, to more spares.  Two sets that miss
    each other in one deal thus both sign the next.  Only in the last deal, which
    hardly any set reaches at 80 percent or more, do empty parts sign.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self.percent = percent
        self._bands = [(1, 100 // percent)]
        self._plans: dict[tuple[int, int], tuple] = {}

    def band(self, size: int) -> int:
        """The number of the band that holds sets of ``size`` features."""
        while self._bands[-1][1] < size:
            low = self._bands[-1][1] + 1
            self._bands.append((low, low * 100 // self.percent))
        low, high = 0, len(self._bands) - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self._bands[middle][1] < size else (low, middle)
        return low

    def _plan(self, band: int, deal: int) -> tuple[int, int, np.ndarray, int]:
        """Partitions, parts in each, the part subsets that sign, and spare partitions."""
        if (band, deal) not in self._plans:
            differing = (100 - self.percent) * 2 * self._bands[band][1] // (100 + self.percent)
            if differing <= FEW:
                parts = differing + 3 if differing else 1
                chosen, partitions, spare = itertools.combinations(range(parts), parts - differing), 1, 0
            else:
                needed = differing // 2 + 1
                # The smallest set that signs leaves about a fifth of the partitions with an empty part at 80 percent.
                spare = 1 + needed // (2 if deal else 4 if DENSE <= self.percent < 85 else 16)
                parts, chosen, partitions = 2, itertools.combinations(range(2), 1), needed + spare
            subsets = np.zeros((0, parts), U64)
            for some in chosen:
                row = np.zeros((1, parts), U64)
                row[0, list(some)] = 1
                subsets = np.concatenate([subsets, row])
            self._plans[band, deal] = partitions, parts, subsets, spare
        return self._plans[band, deal]

    def _of_band(self, features: np.ndarray, band: int, deal: int = 0) -> np.ndarray:
        partitions, parts, subsets, spare = self._plan(band, deal)
        dealt = mix(features + U64((deal << 32) + 2 * band + 1))
        cell = ((dealt >> U64(32)) % U64(partitions * parts)).astype(np.int64)
        cells = partitions * parts
        held = np.bincount(cell, minlength=cells)
        # Sums of 64-bit hashes by cell, as two exact sums of halves.
        low = np.bincount(cell, weights=(features & U64(0xFFFFFFFF)).astype(np.float64), minlength=cells)
        high = np.bincount(cell, weights=(features >> U64(32)).astype(np.float64), minlength=cells)
        sums = (low.astype(U64) + (high.astype(U64) << U64(32))).reshape(partitions, parts)
        total = sums @ subsets.T
        counts = held.reshape(partitions, parts) @ subsets.T.astype(np.int64)
        place = np.arange(total.size, dtype=U64).reshape(total.shape) + U64((band << 40) + (deal << 32))
        signed = mix(mix(total) + mix(place))
        empty = counts == 0
        if np.count_nonzero(empty.any(axis=1)) <= spare:
            return signed[~empty]
        if deal == DEALS - 1 or self.percent < DENSE:
            return signed.ravel()
        return np.concatenate([signed[~empty], self._of_band(features, band, deal + 1)])

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Signatures of a set of distinct 64-bit hashes; none for the empty set."""
        size = len(features)
        if size == 0:
            return np.zeros(0, U64)
        own = self.band(size)
        found = [self._of_band(features, own)]
        if size * 100 >= self.percent * (self._bands[own][1] + 1):
            self.band(self._bands[own][1] + 1)
            found.append(self._of_band(features, own + 1))
        return np.concatenate(found)


def set_key(features: np.ndarray) -> int:
    """A 64-bit name of a set of features, the same for equal sets; as a signed number."""
    total = np.add.reduce(mix(features + U64(len(features)))) if len(features) else U64(0)
    return int(np.array([total], U64).view(np.int64)[0])


def sketch(features: np.ndarray, percent: int) -> bytes:
    """What tells sets apart that cannot match, in one byte for each point or feature.

    Sets of SMALL features or more have the first feature after each of POINTS
    places on the circle of hashes.  The share of places on which two sets agree
    is near their Jaccard likeness.  For sets that match at 80 percent, too few
    agree once in some ten million pairs of the smallest, and far less often in
    others.  Smaller sets, and those that can match one, have all their features.
    Below 80 percent matches could agree in too few places, so there is no sketch.
    """
    if percent < 80:
        return b""
    listed = b""
    if len(features) * percent <= (SMALL - 1) * 100:
        listed = (mix(features) >> U64(56)).astype(np.uint8).tobytes()
    if len(features) < SMALL:
        return listed
    after = np.searchsorted(features, _AROUND) % len(features)
    return (mix(features[after]) >> U64(56)).astype(np.uint8).tobytes() + listed


def _bucket_bits(source: DataFrame, percent: int) -> int:
    """How many leading bits of a signature name its bucket, from the size of all texts.

    A set signs about as often as it may differ from another, in two bands and with some spare.
    """
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    signatures = 0.45 * size * 2 * (100 - percent) / (100 + percent)
    return max(0, math.ceil(math.log2(max(signatures, 1) / GATHERED)))


def _signed(id_type: T.DataType) -> T.StructType:
    """Rows of two kinds: packed signatures of one bucket, or a document with the set that it holds."""
    document = T.StructType([T.StructField("id", id_type), T.StructField("size", T.LongType()),
                             T.StructField("sketch", T.BinaryType())])
    packed = T.StructType([T.StructField(name, T.BinaryType()) for name in ("nodes", "counts", "signatures")])
    return T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("packed", packed),
                         T.StructField("node", T.LongType()), T.StructField("document", document)])


def pack(signature: np.ndarray, node: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Signatures of one bucket by set: each set once, how many follow, and their last TOLD bytes."""
    order = np.argsort(node, kind="stable")
    signature, node = signature[order], node[order]
    # A set with many signatures is listed again after 255 of them, so that a byte holds each count.
    place = np.arange(len(node)) - np.searchsorted(node, node)
    starts = np.flatnonzero(place % 255 == 0)
    counts = np.diff(np.append(starts, len(node))).astype(np.uint8)
    last = np.ascontiguousarray(signature.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOLD])
    return node[starts].astype("<i8").tobytes(), counts.tobytes(), last.tobytes()


def unpack(nodes: bytes, counts: bytes, signatures: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The signatures, as told apart in their bucket, and their sets."""
    wide = np.zeros((len(signatures) // TOLD, 8), np.uint8)
    wide[:, :TOLD] = np.frombuffer(signatures, np.uint8).reshape(-1, TOLD)
    return wide.view("<u8").ravel(), np.repeat(np.frombuffer(nodes, "<i8"), np.frombuffer(counts, np.uint8))


def _sign(words: int, percent: int, bits: int, arrow: pa.Schema):
    """A row for each document, and the distinct signatures of stretches of documents, packed by bucket.

    Of equal signatures met in one stretch only the first set is passed on.  Each
    other set is tied to it by one signature that only the two share, so a large
    group of copies or near copies sends little to the shuffle.
    """
    def combined(signatures: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        signature, node = np.concatenate(signatures), np.concatenate(nodes)
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        new = np.ones(len(signature), bool)
        new[1:] = signature[1:] != signature[:-1]
        first = node[np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))]
        ties = np.unique(np.stack([node, first], axis=1)[node != first], axis=0)
        tie = mix(mix(ties[:, 0].view(U64)) + ties[:, 1].view(U64))
        signature = np.concatenate([signature[new], tie, tie])
        node = np.concatenate([node[new], ties[:, 0], ties[:, 1]])
        bucket = (signature >> U64(64 - bits)).astype(np.int32) if bits else np.zeros(len(signature), np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(2**bits + 1))
        held = [b for b in range(2**bits) if cuts[b] < cuts[b + 1]]
        packed = zip(*[pack(signature[some], node[some]) for some in (order[cuts[b]:cuts[b + 1]] for b in held)])
        columns = pa.StructArray.from_arrays([pa.array(part, pa.binary()) for part in packed], fields=list(arrow.field("packed").type))
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), columns, pa.nulls(len(held), pa.int64()),
                                           pa.nulls(len(held), arrow.field("document").type)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scheme, signatures, nodes, held = PartEnum(percent), [], [], 0
        done = TaskContext.get().partitionId()
        for batch in batches:
            keys, sizes, sketches = [], [], []
            for raw in utf8(batch.column("text")):
                features = shingles(raw, words)
                key = set_key(features)
                keys.append(key if len(features) else None)
                sizes.append(len(features))
                sketches.append(sketch(features, percent))
                if percent < 100 and len(features):
                    signatures.append(scheme.signatures(features))
                    nodes.append(np.full(len(signatures[-1]), key, np.int64))
                    held += len(signatures[-1])
                if held >= COMBINED:
                    yield combined(signatures, nodes)
                    signatures, nodes, held = [], [], 0
            # Documents meet nothing: they are dealt to all buckets in turn.
            bucket = pa.array(np.arange(done, done + len(keys)) % 2**bits, pa.int32())
            done += len(keys)
            document = pa.StructArray.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                                                  fields=list(arrow.field("document").type))
            yield pa.RecordBatch.from_arrays([bucket, pa.nulls(len(keys), arrow.field("packed").type), pa.array(keys, pa.int64()),
                                              document], schema=arrow)
        if held:
            yield combined(signatures, nodes)
    return run


def meetings(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets that share a signature with another, as distinct pairs of a group's name and a set.

    Signatures of the same sets are told by a common name.  It is made of
    extremes, so it does not matter how often a set comes with a signature.
    """
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    ends = np.append(starts[1:], len(node))
    low, high = node[starts], node[ends - 1]
    least = np.minimum.reduceat(mix(node.view(U64)), starts)
    name = mix(mix(mix(low.view(U64)) + high.view(U64)) + least).view(np.int64)
    met = np.repeat(low != high, ends - starts)
    group, node = np.repeat(name, ends - starts)[met], node[met]
    order = np.lexsort((node, group))
    group, node = group[order], node[order]
    new = np.append(True, (group[1:] != group[:-1]) | (node[1:] != node[:-1]))[:len(node)]
    return group[new], node[new]


def _meet(arrow: pa.Schema):
    """Passes documents on, and turns each bucket of a stream sorted by bucket into its meetings."""
    def rows(node: pa.Array, document: pa.Array, group: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([node, document, group], schema=arrow)

    def answer(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        group, node = meetings(*(np.concatenate(values) for values in zip(*parts)))
        for start in range(0, len(node), COMBINED):
            some = node[start:start + COMBINED]
            yield rows(pa.array(some), pa.nulls(len(some), arrow.field("document").type), pa.array(group[start:start + COMBINED]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            documents = batch.filter(batch.column("document").is_valid())
            yield rows(documents.column("node"), documents.column("document"), pa.nulls(len(documents), pa.int64()))
            packed = batch.filter(batch.column("packed").is_valid())
            for key, part in zip(packed.column("bucket").to_pylist(), packed.column("packed").to_pylist()):
                if key != bucket and parts:
                    yield from answer(parts)
                    parts = []
                bucket = key
                parts.append(unpack(**part))
        if parts:
            yield from answer(parts)
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of the given sets have at least ``percent`` of their union in common."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    column, rows = (np.cumsum(shared) - 1)[column[kept]], rows[kept]
    common = np.zeros((len(sets), len(sets)))
    # Columns ascend, so each block of them is one stretch of rows.
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + COLUMNS, COLUMNS))
    for block, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[rows[start:end], column[start:end] - block * COLUMNS] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    near = common * 100 >= percent * union
    np.fill_diagonal(near, False)
    return near


def _roots(near: np.ndarray) -> np.ndarray:
    """The first member reachable from each member."""
    root = np.full(len(near), -1)
    for start in range(len(near)):
        if root[start] < 0:
            front = np.zeros(len(near), bool)
            front[start] = True
            while front.any():
                root[front] = start
                front = near[front].any(axis=0) & (root < 0)
    return root


def _may_match(sketches: list[bytes], percent: int):
    """A function of some sets and one set, by number: which of them can match it by their sketches."""
    points = np.frombuffer(b"".join(s[:POINTS] if len(s) >= POINTS else bytes(POINTS) for s in sketches),
                           np.uint8).reshape(-1, POINTS)
    large = np.array([len(s) >= POINTS for s in sketches], bool)
    listed = [s[POINTS:] if len(s) >= POINTS else s for s in sketches]
    sizes = np.array([len(s) for s in listed], np.int64)
    # Features of a set by the last bits of their bytes: two sets have no more in common than these counts.
    cells = np.repeat(np.arange(len(sketches)) * BUCKETS, sizes) + np.frombuffer(b"".join(listed), np.uint8) % BUCKETS
    counts = np.bincount(cells, minlength=len(sketches) * BUCKETS).astype(np.uint8).reshape(-1, BUCKETS)

    def near(some: np.ndarray, one: int) -> np.ndarray:
        found = large[some] & large[one]
        if large[one]:
            found &= (points[some] == points[one]).sum(axis=1) >= AGREE
        if sizes[one]:
            both = np.flatnonzero(sizes[some] > 0)
            common = np.minimum(counts[some[both]], counts[one]).sum(axis=1, dtype=np.int64)
            found[both] = common * 100 >= percent * (sizes[some[both]] + sizes[one] - common)
        return found
    return near


def _likely(percent: int):
    """Links sets of one group whose sketches let them match, along a tree instead of in all pairs."""
    def tree(nodes: list[int], sketches: list[bytes]) -> list[tuple[int, int]]:
        if percent < 80:
            return [(node, nodes[0]) for node in nodes[1:]]
        may_match = _may_match(sketches, percent)
        left, links = np.arange(len(nodes)), []
        while len(left) > 1:
            front, left = [left[0]], left[1:]
            root = nodes[front[0]]
            while front and len(left):
                near = may_match(left, front.pop())
                links += [(nodes[i], root) for i in left[near]]
                front += left[near].tolist()
                left = left[~near]
        return links

    def answer(links: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sketches = None, [], []
        for batch in batches:
            links = []
            for key, node, held in zip(*(batch.column(c).to_pylist() for c in ("group", "node", "sketch"))):
                if key != group:
                    links += tree(nodes, sketches) if len(nodes) > 1 else []
                    group, nodes, sketches = key, [], []
                nodes.append(node)
                sketches.append(held)
            yield answer(links)
        if len(nodes) > 1:
            yield answer(tree(nodes, sketches))
    return run


_COMPARED = "node long, root long, links long"


def _compare(words: int, percent: int):
    """Compares the sets of each group in a stream sorted by group.

    A group is two sides of a cluster, or a whole small one.  Pairs within a
    side count in one group only: that with the next side, or for the last
    side that with the one before.
    """
    arrow = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])

    def answer(members: list[tuple]) -> pa.RecordBatch:
        group, nodes, sides = members[0][0], [m[1] for m in members], np.array([m[2] for m in members])
        copies, sets = np.array([m[3] for m in members]), [m[4] for m in members]
        near = linked(sets, percent)
        _, left, right, last = group
        counts = sides[:, None] != sides[None, :]
        if right == left + 1 or right == left:
            counts |= (sides[:, None] == left) & (sides[None, :] == left)
        if right == last and left == last - 1:
            counts |= (sides[:, None] == right) & (sides[None, :] == right)
        links = ((near & counts) * copies).sum(axis=1)
        root = [nodes[r] for r in _roots(near)]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(root, pa.int64()),
                                           pa.array(links, pa.int64())], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "left", "right", "last")))
            rest = zip(*(batch.column(c).to_pylist() for c in ("node", "side", "copies")))
            for key, (node, side, copies), raw in zip(keys, rest, utf8(batch.column("text"))):
                if key != group:
                    if members:
                        yield answer(members)
                    group, members = key, []
                features = shingles(raw, words)
                # Where keys repeat, the join also brought the texts of other sets.
                if set_key(features) == node and all(node != m[1] for m in members):
                    members.append((key, node, side, copies, features))
        if members:
            yield answer(members)
    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Groups documents whose word shingles are linked by Jaccard likeness.

    Two documents are linked when their sets of distinct ``words``-word
    shingles have at least ``percent`` percent of their union in common; A-Z
    count as a-z.  Returns one row per row of ``docs``: ``key``, ``n_shingles``,
    ``n_links`` (rows linked to it, copies included) and ``component_id``, the
    smallest ``key`` reachable by links.  Texts that are null or hold no word
    are linked with nothing, a null ``key`` reads as any other.

    Copies share one set, and only sets are compared.  Sets that share a
    PartEnum signature, and whose sketches do not rule out a match, form
    clusters; within a cluster, blocks of sets are compared exactly.  No list
    of pairs is made.
    """
    schema = _signed(docs.schema[key].dataType)
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    bits = _bucket_bits(source, percent)
    signed = source.mapInArrow(_sign(words, percent, bits, to_arrow_schema(schema)), schema)
    found = T.StructType([schema["node"], schema["document"], T.StructField("group", T.LongType())])
    met = write_once(signed.repartitionById(2**bits, "bucket").sortWithinPartitions("bucket")
                     .mapInArrow(_meet(to_arrow_schema(found)), found))
    documents = met.where("document is not null").select("document.*", "node")
    sketches = documents.where("node is not null").groupBy("node").agg(F.min("sketch").alias("sketch"))
    meetings = (met.where("document is null").select("group", "node").distinct().join(sketches, "node")
                .repartition("group").sortWithinPartitions("group", "node"))
    clusters = components(meetings.mapInArrow(_likely(percent), "a long, b long"))

    # One document stands for each set that has a candidate.
    sizes = clusters.groupBy("component").count().select(
        "component", F.expr(f"int((count + {SIDE - 1}) div {SIDE}) - 1").alias("last"))
    sets = documents.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"))
    chosen = write_once(clusters.join(sizes, "component").join(sets, "node")
                        .withColumn("side", F.expr("int(pmod(xxhash64(node), last + 1))")))
    # The chosen sets grow with the documents, so the join must not count on a broadcast.
    texts = source.join(chosen.withColumnRenamed("id", "of").hint("merge"), F.col("id").eqNullSafe(F.col("of")))
    others = F.when(F.col("last") == 0, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), "last"), lambda other: other != F.col("side")))
    groups = (texts.withColumn("other", F.explode(others))
              .select(F.col("component").alias("cluster"), F.least("side", "other").alias("left"),
                      F.greatest("side", "other").alias("right"), "last", "node", "side", "copies", "text")
              .repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right"))
    compared = write_once(groups.mapInArrow(_compare(words, percent), _COMPARED))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))

    labels = (sets.join(joined, "node", "left").join(links, "node", "left")
              .select("node", "copies", "links", F.coalesce("component", "node").alias("component"), "id"))
    least = labels.groupBy("component").agg(F.min("id").alias("least"))
    named = labels.join(least, "component").select(
        "node", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return documents.join(named, "node", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "id").alias("component_id"))
