"""Fixed-size training sequences by power-of-two decomposition of documents."""

from __future__ import annotations

import json
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from pulmo.llm.tables import write_once

# Words kept with their ids by each Python worker; a full table starts anew.
KNOWN_WORDS = 400_000
# Texts are tokenised in groups of about this many characters.
GROUP_CHARS = 1_000_000
# Two white-space characters around a space, or before the end of the text: there a
# tokenizer may join white space across the cut between two words.
_WIDE_SPACE = re.compile(r"\s \s|\s\s\Z")


# How byte-level BPE files cut a text before merging.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes in such a file: printable ones for themselves, then 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of texts by a byte-level BPE file of the ``tokenizers`` library.

    Such a tokenizer never merges across the start of a word with its leading
    space, so the ids of each distinct word are looked up once and joined.
    New words go to tiktoken, which merges the same vocabulary several times
    as fast; words that may hold an added token, and texts with runs of three
    or more white-space characters, go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names = _byte_names()
        self._added = [t["content"] for t in content["added_tokens"]]
        ranks = {bytes(names[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in self._added}
        self._whole = Tokenizer.from_file(path)
        self._merger = tiktoken.Encoding("words", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        merge, pack = self._merger.encode_ordinary, struct.pack
        return [self._encode([w])[0] if any(t in w for t in self._added) else pack(f"<{len(i := merge(w))}I", *i)
                for w in words]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [None if _WIDE_SPACE.search(t) else t.split(" ") for t in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        known = self._known
        new = list(set().union(*(w[1:] for w in words if w)).difference(known))
        known.update(zip(new, self._words([" " + w for w in new])))
        alone = self._encode([t if w is None else w[0] for t, w in zip(texts, words)])
        return [first if w is None else first + b"".join([known[x] for x in w[1:]])
                for first, w in zip(alone, words)]


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in groups of bounded size, each with the row it starts at; null as empty."""
    start, group, size = 0, [], 0
    for i, text in enumerate(texts):
        value = text.as_py() or ""
        group.append(value)
        size += len(value)
        if size >= GROUP_CHARS:
            yield start, group
            start, group, size = i + 1, [], 0
    if group:
        yield start, group


def _splitter(tokenizer: str, end_id: int, longest: int, schema: pa.Schema) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = WordTokenizer(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, texts in _batches(batch.column("_text")):
                rows, starts, lengths, totals, ids, places = [], [], [], [], [], []
                for i, found in enumerate(encoder.ids(texts)):
                    found += end
                    at, total = 0, len(found) // 4
                    for length in binary_lengths(total, longest):
                        rows.append(first + i)
                        starts.append(at)
                        lengths.append(length)
                        totals.append(total)
                        ids.append(found[4 * at:4 * (at + length)])
                        places.append(made[length])
                        made[length] += 1
                        at += length
                keys = batch.drop_columns(["_text"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(starts, pa.int64()),
                                                  pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                                                  pa.array(ids, pa.binary()),
                                                  pa.array([task] * len(rows), pa.int32()),
                                                  pa.array(places, pa.int64())], schema=schema)
    return split


def split_documents(docs: DataFrame, tokenizer: str, text: str = "text", keys: tuple[str, ...] = ("doc_id",),
                    end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Cuts each document's token ids into pieces whose lengths are powers of two.

    Returns the ``keys`` with ``start``, ``length``, ``doc_tokens`` (ids of the
    whole document, with the closing ``end_id``) and ``ids`` (little-endian
    unsigned 32-bit).  A null text counts as empty and gives one piece that
    holds ``end_id``.  ``tokenizer`` is a file that every executor can open.
    ``task`` and ``place`` tell apart the pieces of one length: the task that
    made a piece, and how many of that length it had made before.
    """
    added = [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens")]
    schema = T.StructType([*docs.select(*keys).schema.fields, *added, T.StructField("ids", T.BinaryType()),
                           T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType())])
    source = docs.select(*keys, F.col(text).alias("_text"))
    return source.mapInArrow(_splitter(tokenizer, end_id, longest, to_arrow_schema(schema)), schema)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Gives every piece a sequence of its own, numbered so that equal lengths are neighbours.

    A sequence never crosses documents and, being a power of two long, needs no
    padding in a batch of its length.  ``sequence_id`` is gapless from 0, from
    the longest pieces to the shortest; ``offset`` is the piece's place in its
    sequence, always 0.  The pieces are written once and not shuffled: only the
    number of pieces of each length and task is summed up.
    """
    pieces = write_once(pieces)
    counts = pieces.groupBy("length", "task").count()
    longer = counts.groupBy("length").agg(F.sum("count").alias("all")).withColumn(
        "longer", F.sum("all").over(Window.orderBy(F.col("length").desc())) - F.col("all"))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    starts = counts.withColumn("before", before).join(F.broadcast(longer), "length").select(
        "length", "task", (F.col("longer") + F.col("before")).alias("first"))
    return (pieces.join(starts, ["length", "task"])
            .withColumn("sequence_id", F.col("first") + F.col("place"))
            .withColumn("offset", F.lit(0).cast("long")).drop("first", "task", "place"))
