"""Quality scores by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulmo.llm.text import utf8, word_bounds, word_hashes

STATISTICS = ("length", "word_length", "word_spread", "upper", "digits", "marks", "symbols", "others",
              "distinct_words", "lines", "repeated_lines", "closed_words", "commonest_word")

_KIND = np.zeros(256, np.int8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_KIND[[i for i in range(33, 127) if not chr(i).isalnum() and _KIND[i] == 0]] = 4
_KIND[128:] = 5


def statistics(raw: np.ndarray) -> np.ndarray:
    """The statistics of a text's UTF-8 bytes, shares on a square-root scale, sizes on a log scale."""
    start, end = word_bounds(raw)
    words, size = len(start), max(len(raw), 1)
    kinds = np.bincount(_KIND[raw], minlength=6)[1:] / size
    lengths = (end - start).astype(float)
    _, counts = np.unique(word_hashes(raw), return_counts=True)
    lines = [x for x in raw.tobytes().split(b"\n") if x]
    closed = np.count_nonzero(_KIND[raw[end - 1]] == 3) if words else 0
    shares = [*kinds, len(counts) / max(words, 1), len(lines) / max(words, 1),
              1 - len(set(lines)) / max(len(lines), 1), closed / max(words, 1),
              counts.max() / words if words else 0.0]
    sizes = [np.log1p(words), np.log1p(lengths.mean() if words else 0.0), np.log1p(lengths.std() if words else 0.0)]
    return np.concatenate([sizes, np.sqrt(np.clip(shares, 0, 1))])


def with_statistics(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and one double per statistic of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(raw) for raw in utf8(batch.column("_text"))]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["_text"]).columns, *(pa.array(found[:, i]) for i in range(len(STATISTICS)))],
                names=[*keys, *STATISTICS])

    source = docs.select(*keys, F.col(text).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema)
    return source.mapInArrow(run, f"{kinds}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityModel:
    """For labels 0 and 1: the mean, the inverse Cholesky factor of the covariance and the log weight."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def score(self) -> Column:
        """The chance of label 1 as an expression over the statistics."""
        density = []
        for mean, whitener, constant in zip(self.means, self.whiteners, self.constants):
            centred = [F.col(s) - float(m) for s, m in zip(STATISTICS, mean)]
            distance = F.lit(0.0)
            for i, row in enumerate(whitener):
                projected = sum((centred[j] * float(row[j]) for j in range(1, i + 1)), centred[0] * float(row[0]))
                distance = distance + projected * projected
            density.append(F.lit(float(constant)) - distance / 2)
        return 1 / (1 + F.exp(F.least(density[0] - density[1], F.lit(700.0))))


def fit_quality(labelled: DataFrame, label: str = "label", shrinkage: float = 0.1) -> QualityModel | None:
    """Fits the discriminant on rows that hold the statistics and a label, 0 or 1.

    Sums and products over all labelled rows give both class means and
    covariances in one aggregate.  Each covariance is drawn towards the pooled
    one and that towards its diagonal by ``shrinkage``.  Returns None without
    rows of both labels.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*"), *[F.sum(s) for s in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]).collect()
    if len(rows) < 2:
        return None
    counts, means, scatter = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in rows:
        k, n = int(row[0]), row[1]
        counts[k], means[k] = n, np.array(row[2:2 + d]) / n
        for (i, j), total in zip(pairs, row[2 + d:]):
            scatter[k, i, j] = scatter[k, j, i] = total - n * means[k, i] * means[k, j]
    pooled = scatter.sum(axis=0) / counts.sum()
    pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-6 * np.eye(d)
    whiteners, constants = [], []
    for k in (0, 1):
        own = (1 - shrinkage) * scatter[k] / counts[k] + shrinkage * pooled
        factor = np.linalg.cholesky(own)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiteners), np.array(constants))
