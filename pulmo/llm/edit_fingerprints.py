"""Order MinHash fingerprints, whose likeness follows the edit distance of texts."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulmo.llm.tables import write_once
from pulmo.llm.text import mix

# The part of a 64-bit number that holds a hash; the rest holds a place in the text.
HASH = np.uint64(0xFFFFFFFF00000000)
STEP = np.uint64(0x100000001B3)


class OrderMinHash:
    """Order MinHash of texts: ``hashes`` components from runs of ``width`` code points.

    Every run is numbered by how often it occurred before.  Each component
    takes the ``kept`` numbered runs that its hash function ranks lowest, puts
    them back in text order and hashes the sequence.  Two texts share a
    component only if they share these runs in the same order.  A text shorter
    than ``width`` is one run; an empty text has the fingerprint of no run.

    A hash function is one of ``orders`` random orders of the runs, read round
    the circle from a point of its own, so one sort serves several functions.
    """

    def __init__(self, width: int = 6, hashes: int = 64, kept: int = 2, orders: int = 4, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.width, self.hashes, self.kept = width, hashes, kept
        # Odd factors permute the 32-bit numbers, so a rank leads back to its run.
        factors = [int(x) * 2 + 1 for x in draw.integers(0, 2**31, orders)]
        self._factors = [(np.uint32(x), np.uint32(pow(x, -1, 2**32))) for x in factors]
        each = hashes // orders
        points = (np.arange(each) * (2**32 // each) + draw.integers(0, 2**32, (orders, 1))) % 2**32
        self._points = points.astype(np.uint32)

    def _numbered_runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A 32-bit hash of every run with its occurrence number, ascending, and the run's place."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        left = width = min(self.width, len(points))
        n = len(points) - width + 1 if width else 0
        # Hashes of 1, 2, 4 .. code points, joined by the binary digits of the width.
        runs, piece, length, factor = np.full(n, width, np.uint64), points, 1, int(STEP)
        while left:
            if left & 1:
                runs = runs * np.uint64(factor) + piece[:n]
                piece = piece[length:]
            left >>= 1
            if left:
                piece = piece[:-length] * np.uint64(factor) + piece[length:]
                length, factor = 2 * length, factor * factor % 2**64
        # Sorted by hash and place, equal runs are neighbours in text order.
        keyed = mix(runs)
        keyed &= HASH
        keyed |= np.arange(n, dtype=np.uint64)
        keyed.sort()
        run = (keyed >> np.uint64(32)).astype(np.uint32)
        again = np.flatnonzero(run[1:] == run[:-1]) + 1
        if len(again):
            # Numbers within a series of repeats: 1, 2, .. from its first repeat on.
            count = np.arange(1, len(again) + 1)
            first = np.ones(len(again), bool)
            first[1:] = np.diff(again) > 1
            seen = count - np.maximum.accumulate(np.where(first, count - 1, 0))
            run[again] ^= (seen * 0x9E3779B1).astype(np.uint32)
            keyed = (run.astype(np.uint64) << np.uint64(32)) | (keyed & ~HASH)
            keyed.sort()
            run = (keyed >> np.uint64(32)).astype(np.uint32)
        return run, keyed.astype(np.uint32)

    def of(self, text: str) -> np.ndarray:
        """The fingerprint of a text: ``hashes`` unsigned 16-bit numbers."""
        runs, places = self._numbered_runs(text)
        n = len(runs)
        if n == 0:
            return np.zeros(self.hashes, np.uint16)
        kept = np.arange(min(self.kept, n))[:, None]
        chosen = []
        for (factor, inverse), points in zip(self._factors, self._points):
            ranks = runs * factor
            ranks.sort()
            chosen.append(ranks[(np.searchsorted(ranks, points) + kept) % n] * inverse)
        chosen = np.concatenate(chosen, axis=1)
        order = np.argsort(places[np.searchsorted(runs, chosen)], axis=0, kind="stable")
        chosen = np.take_along_axis(chosen, order, axis=0).astype(np.uint64)
        total = np.full(self.hashes, 1, np.uint64)
        for row in chosen:
            total = mix(total * STEP + row)
        return (total >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal components, 0 to 1."""
    return float(np.mean(a == b))


def edited_with_next(text: str, following: str, share: int = 4) -> str:
    """``text`` with its last ``1 / share`` replaced by as many first characters of ``following``."""
    cut = len(text) // share
    return text[:len(text) - cut] + following[:cut]


class _Row:
    """A document on its way past its neighbour, with its fingerprint."""

    def __init__(self, key, text: str | None, sketch: OrderMinHash):
        self.key, self.text = key, text or ""
        self.fingerprint = sketch.of(self.text)

    def against(self, following: _Row, sketch: OrderMinHash) -> dict:
        edited = edited_with_next(self.text, following.text)
        other = sketch.of(edited)
        return {"_id": self.key, "n_chars": len(self.text),
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(),
                "fingerprint": self.fingerprint.astype(">u2").tobytes(),
                "edited_fingerprint": other.astype(">u2").tobytes(),
                "near_edited": likeness(self.fingerprint, other),
                "near_next": likeness(self.fingerprint, following.fingerprint)}


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  sketch: OrderMinHash | None = None) -> DataFrame:
    """Fingerprints every text and its edited form, made with the next document's start.

    Documents follow each other by ``key`` (equal keys by text); the first
    follows the last.  Returns ``key`` with ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    A null text counts as empty; repeated rows are all kept.

    Texts are sorted by range once and compared as they stream past.  The first
    and last document of each range meet their neighbours in a second, small
    job over two rows a range.
    """
    sketch = sketch or OrderMinHash()
    kind = docs.schema[key].dataType
    digests = ("edited_sha256", "fingerprint", "edited_fingerprint")
    results = T.StructType([T.StructField("_id", kind), T.StructField("n_chars", T.LongType()),
                            *[T.StructField(n, T.BinaryType()) for n in digests],
                            T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])
    edges = [T.StructField("_part", T.IntegerType()), T.StructField("_last", T.BooleanType()),
             T.StructField("_text", T.StringType())]
    streamed = T.StructType([*results.fields, *edges])
    arrow = to_arrow_schema(streamed)

    def batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while some := list(itertools.islice(rows, 500)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def rows() -> Iterator[dict]:
            before = None
            for batch in batches:
                for k, t in zip(batch.column(0), batch.column(1)):
                    row = _Row(k.as_py(), t.as_py(), sketch)
                    if before is None:
                        yield {"_id": row.key, "_text": row.text, "_part": part, "_last": False}
                    else:
                        yield before.against(row, sketch)
                    before = row
            if before is not None:
                yield {"_id": before.key, "_text": before.text, "_part": part, "_last": True}
        return batched(rows())

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            start = before = None
            for batch in batches:
                for k, last, t in zip(*batch.columns):
                    row = _Row(k.as_py(), t.as_py(), sketch)
                    if last.as_py():
                        before = row
                    elif before is None:
                        start = row
                    else:
                        yield before.against(row, sketch)
            if before is not None:
                yield before.against(start, sketch)
        return batched(rows())

    ordered = (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
               .repartitionByRange("_id", "_text").sortWithinPartitions("_id", "_text"))
    done = write_once(ordered.mapInArrow(within, streamed))
    ends = (done.where("_part is not null").select("_id", "_last", "_text", "_part").coalesce(1)
            .sortWithinPartitions("_part", "_last").drop("_part"))
    return (done.where("_part is null").union(ends.mapInArrow(between, streamed))
            .drop("_part", "_last", "_text").withColumnRenamed("_id", key)
            .withColumns({name: F.lower(F.hex(name)) for name in digests}))
