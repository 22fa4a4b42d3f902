"""How far the word use of sources differs within each language, from stripes of term counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulmo.llm.tables import write_once

# Maps A-Z to a-z and every other ASCII byte that is no letter to a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# A long text is cut into terms this many bytes at a time.
STRETCH = 1 << 22
# Counts compared at once when stripes are turned into divergences.
CELLS = 1 << 20
# Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
STRIPES = "lang string, term string, stripe array<struct<source: string, documents: long, n: long>>"
DIVERGENCES = "lang string, source string, part string, item string, value long"


def terms(raw: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, repeats kept: runs of characters that are letters or not ASCII, A-Z as a-z."""
    plain, at = raw.translate(LETTERS), 0
    while at < len(plain):
        end = plain.find(b" ", at + STRETCH)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def _stripes(groups: dict) -> Iterator[pa.RecordBatch]:
    """One row for each language and term: its documents and occurrences by source."""
    langs: dict = defaultdict(lambda: defaultdict(list))
    for (lang, source), (documents, counts) in groups.items():
        stripes = langs[lang]
        for term, n in counts.items():
            stripes[term].append((source, documents[term], n))
    for lang, stripes in langs.items():
        source, documents, n = zip(*chain.from_iterable(stripes.values()))
        cells = pa.StructArray.from_arrays([pa.array(source, pa.string()), pa.array(documents, pa.int64()),
                                            pa.array(n, pa.int64())], names=["source", "documents", "n"])
        ends = np.cumsum([0] + [len(stripe) for stripe in stripes.values()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(stripes), pa.string()), pa.array(list(stripes), pa.binary()).cast(pa.string()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells)], names=["lang", "term", "stripe"])


def _fold(held: int):
    """Folds whole documents into stripes and spills them when they have ``held`` counts.

    Every document also counts for the empty term, without occurrences, so each
    source is known even if it has no terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, lang, source in zip(texts, *(batch.column(c).to_pylist() for c in ("lang", "source"))):
                documents, counts = groups[lang, source]
                size -= len(counts)
                counts[b""] += 0
                distinct = {b""}
                for some in terms(text.as_py()):
                    counts.update(some)
                    distinct.update(some)
                documents.update(distinct)
                size += len(counts)
                if size >= held:
                    yield from _stripes(groups)
                    groups.clear()
                    size = 0
        if groups:
            yield from _stripes(groups)
    return run


def shares(count: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """1 + the floor of PARTS * (count + 2) / (total + 2 * kept), exact for totals below 9e15."""
    whole = np.maximum(total + 2 * kept, 1)
    rest, share = count + 2, np.zeros(np.broadcast(count, total).shape, np.int64)
    # Long division in three steps of a thousand, so no product leaves 64 bits.
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + step
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The floor of (p - q)^2 / (p + q), exact."""
    return (p - q) ** 2 // (p + q)


def _highest(value: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest values and of all that equal the last of them."""
    return np.flatnonzero(value >= np.partition(value, -most)[-most]) if len(value) > most else np.arange(len(value))


def _diverge(most: int):
    """Turns merged stripes into summed divergences of two sources, and the terms that stand out in one."""
    def rows(lang: str, part: str, source: list, item: list, value: list) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array(source, pa.string()), pa.array([part] * n, pa.string()),
             pa.array(item, pa.string()), pa.array(value, pa.int64())], names=["lang", "source", "part", "item", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                part = batch.filter(pc.equal(batch.column("lang"), lang))
                profile = part.column("sources")[0].values
                names, totals = profile.field("source"), profile.field("n").to_numpy()
                kept = part.column("kept")[0].as_py()
                pairs = sums.setdefault(lang, (names.to_pylist(), np.zeros((len(names), len(names)), np.int64)))[1]
                step = max(1, CELLS // len(names))
                for start in range(0, part.num_rows, step):
                    some = part.slice(start, step)
                    stripe, term = some.column("stripe"), some.column("term")
                    cells = stripe.flatten()
                    row = np.repeat(np.arange(some.num_rows), pc.list_value_length(stripe).to_numpy())
                    count = np.zeros((some.num_rows, len(names)), np.int64)
                    count[row, pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
                    real = pc.not_equal(term, "").to_numpy(zero_copy_only=False)
                    term, count = term.filter(pa.array(real)), count[real]
                    p = shares(count, totals, kept)
                    for i in range(len(names)):
                        pairs[i] += divergence(p[:, i:i + 1], p).sum(axis=0)
                    q = shares(count.sum(axis=1), totals.sum(), kept)
                    for i, name in enumerate(names.to_pylist()):
                        above = np.flatnonzero((count[:, i] > 0) & (p[:, i] > q))
                        value = divergence(p[above, i], q[above])
                        best = _highest(value, most)
                        yield rows(lang, "term", [name] * len(best), term.take(pa.array(above[best])).to_pylist(), value[best])
        for lang, (names, pairs) in sums.items():
            for i, name in enumerate(names):
                others = names[:i] + names[i + 1:]
                yield rows(lang, "pair", [name] * len(others), others, np.delete(pairs[i], i))
    return run


def source_divergences(docs: DataFrame, least: int = 10, most: int = 10, held: int = 500_000) -> DataFrame:
    """How far sources differ in their words, within each language of ``docs (text, lang, source)``.

    Terms that at least ``least`` documents of a language hold are compared.  A
    source's share of a term is its smoothed part of all occurrences there, in
    billionths; two shares p and q diverge by (p - q)^2 / (p + q), all in whole
    numbers.  Returns ``lang, source, part, item, value, rank``:

    * ``pair``: every other source of the language, with the sum over all terms;
    * ``term``: the ``most`` terms that the source uses more than its language
      does as a whole, with their own divergence.

    Ranks go by value, then by item.  Null texts, languages and sources read as
    empty ones; repeated rows count each time; an empty table gives no rows.

    Each task folds its documents into stripes (a term with its counts by
    source), spills them when they have ``held`` counts, and the stripes are merged
    by term.  A task then holds one number for each pair of sources of a language, as many as
    the result has rows.
    """
    whole = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    merged = (whole.mapInArrow(_fold(held), STRIPES).repartition("lang", "term").select("lang", "term", F.inline("stripe"))
              .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
              .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                           F.collect_list(F.struct("source", "n")).alias("stripe")))
    kept = write_once(merged.where((F.col("documents") >= least) | (F.col("term") == "")).drop("documents"))
    totals = (kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")))
    sizes = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"))
    # One row for each language: Spark sends the written table to all tasks only if it is small.
    profiles = write_once(totals.join(sizes, "lang"))
    found = (kept.join(profiles, "lang").mapInArrow(_diverge(most), DIVERGENCES)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= most))
