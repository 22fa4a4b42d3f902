"""Secrets in texts: known forms, and random strings told from identifiers by Markov models."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pulmo.llm.tables import write_once

# The kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Strings of the characters that keys are written in, long enough to judge.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z]+")
_CODE = np.zeros(128, np.int64)
_CODE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
START = len(SYMBOLS)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def known_spans(text: str, runs: list[re.Match]) -> list[tuple[int, int, int]]:
    """Spans of the known forms as (start, kind number, end), in code points; ``runs`` are RUN's matches."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in runs:
        # Access keys and hex strings of these lengths lie within one run.
        for kind, form, least in ((1, ACCESS, 20), (2, HEX, 24)):
            found += [(run.start() + m.start(), kind, run.start() + m.end())
                      for m in form.finditer(run[0]) if len(m[0]) >= least]
    return sorted(found)


def _free(runs: list[re.Match], known: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each run is clear of all known spans; both lists ascend."""
    free, at, reached = [], 0, -1
    for run in runs:
        while at < len(known) and known[at][0] < run.end():
            reached = max(reached, known[at][2])
            at += 1
        free.append(reached <= run.start())
    return free


def _steps(value: str) -> np.ndarray:
    """A string's transitions as cells of a table: from the start or a character to the next."""
    codes = _CODE[np.frombuffer(value.encode("ascii"), np.uint8)]
    return np.concatenate([[START], codes[:-1]]) * len(SYMBOLS) + codes


@dataclass
class RandomStringModel:
    """``ratio``: for each transition, how much likelier random strings make it, as a logarithm."""

    ratio: np.ndarray
    least: float

    def random(self, value: str) -> bool:
        return float(self.ratio[_steps(value)].sum()) > self.least


def fit_random_strings(samples: DataFrame, odds: float = 10_000.0) -> RandomStringModel | None:
    """Two first-order character models from ``samples`` of (``value``, ``random`` true or false).

    A string counts as random when its likelihood ratio exceeds ``odds``.  All
    samples are counted in their tasks into a table of fixed size.  They are
    written first: where Python also makes them, a task would otherwise hold two
    Python workers at once, and Spark keeps and reuses them all in later jobs.
    Returns None unless there are samples of both labels.
    """
    cells = (len(SYMBOLS) + 1) * len(SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.int64)
        for batch in batches:
            for value, label in zip(batch.column("value").to_pylist(), batch.column("random").to_pylist()):
                np.add.at(counts[int(label)], _steps(value), 1)
        label, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(cell), pa.array(counts[label, cell])],
                                         names=["label", "cell", "n"])

    counts = np.zeros((2, cells))
    totals = (write_once(samples.select("value", "random")).mapInArrow(count, "label long, cell long, n long")
              .groupBy("label", "cell").agg(F.sum("n").alias("n")).collect())
    for row in totals:
        counts[row["label"], row["cell"]] = row["n"]
    if not counts.any(axis=1).all():
        return None
    table = counts.reshape(2, len(SYMBOLS) + 1, len(SYMBOLS)) + 0.5
    share = np.log(table / table.sum(axis=2, keepdims=True))
    return RandomStringModel((share[1] - share[0]).ravel(), float(np.log(odds)))


def random_keys(spark: SparkSession, rows: int = 20_000) -> DataFrame:
    """``rows`` random strings as ``value``, in the alphabets that keys are written in, 16 to 64 characters long.

    They are digests of row numbers, so every run gets the same: hex digits,
    base64 with and without its signs, and capitals with digits.
    """
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 512))
    signs = F.regexp_replace(F.base64(digest), r"[=\s]", "")
    plain = F.regexp_replace(signs, r"[+/]", "")
    forms = F.array(F.lower(F.hex(digest)), signs, plain, F.upper(plain))
    length = (F.pmod(F.xxhash64("id"), F.lit(49)) + 16).cast("int")
    return spark.range(rows).select(F.substr(F.get(forms, F.col("id") % 4), F.lit(1), length).alias("value"))


def _identifiers(text: str, every: int = 50) -> list[str]:
    """Names as programs and files carry them, made of neighbouring words, one for every ``every`` words."""
    words = WORD.findall(text)
    names = []
    for i in range(0, len(words) - 2, every):
        three = words[i:i + 3]
        number = str(zlib.crc32("".join(three).encode()))
        names += ["_".join(three), "".join(w.capitalize() for w in three), f"{three[0]}-{number}", number * 2]
    return [n for n in names if len(n) >= 16]


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples for the models: random keys, and ordinary strings of the texts.

    Ordinary are the long strings clear of known secrets, identifiers made of
    the texts' own words, and lines of one repeated character.  Strings inside known secrets belong to neither,
    since they would teach the models the known forms only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for value in batch.column(0):
                content = value.as_py() or ""
                runs = list(RUN.finditer(content))
                free = _free(runs, known_spans(content, runs)) if runs else []
                values += [r[0] for r, clear in zip(runs, free) if clear] + _identifiers(content)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string())], names=["value"])
    ordinary = docs.select(text).mapInArrow(run, "value string")
    spark = docs.sparkSession
    lines = spark.range(len(SYMBOLS)).select(F.repeat(F.substr(F.lit(SYMBOLS), F.col("id").cast("int") + 1, F.lit(1)), F.lit(40)))
    return (ordinary.union(lines).withColumn("random", F.lit(False))
            .union(random_keys(spark).withColumn("random", F.lit(True))))


def secret_spans(text: Column, model: RandomStringModel | None) -> Column:
    """All secrets of a text as an array of (``kind``, ``start``, ``end``), in code points, end exclusive.

    Known forms are always listed.  The model adds strings of 16 characters or
    more that are clear of them.  Null and empty texts have none.
    """
    arrow = to_arrow_type(SPANS)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        answers = []
        for value in texts:
            content = value.as_py() or ""
            runs = list(RUN.finditer(content))
            found = known_spans(content, runs)
            if model is not None and runs:
                found = sorted(found + [(r.start(), 3, r.end()) for r, free in zip(runs, _free(runs, found))
                                        if free and model.random(r[0])])
            answers.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
        return pa.array(answers, arrow)

    return spans(text)


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or stretch of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        kept = F.substr(text, done.at + 1, F.greatest(span.start - done.at, F.lit(0)))
        marked = F.when(span.start >= done.at, F.concat(done.text, kept, F.lit(mark))).otherwise(done.text)
        return F.struct(marked.alias("text"), F.greatest(done.at, span.end).alias("at"))

    rest = lambda done: F.concat(done.text, F.substr(text, done.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.reduce(spans, start, add, rest)).otherwise(text)
