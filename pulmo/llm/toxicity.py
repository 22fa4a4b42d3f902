"""Toxicity scores from character n-grams weighed by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.llm.tables import write_once

# N-grams are hashed to this many features.
FEATURES = 1 << 20
LENGTHS = (4, 5, 6)
STEP = np.uint32(0x01000193)


def ngrams(text: str | None) -> np.ndarray:
    """Feature numbers of a text's character n-grams, lower-cased, repeats kept.

    A space is put before and after the text, so words at its ends count too.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    run = np.zeros(len(points), np.uint32)
    for i in range(max(LENGTHS)):
        n = len(points) - i
        if n <= 0:
            break
        run = run[:n] * STEP + points[i:]
        if i + 1 in LENGTHS:
            mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * i)
            found.append(mixed >> np.uint32(32 - 20))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class ToxicityModel:
    """``weights`` by feature, zero where a feature is not used, and the ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The chance, 0 to 1, that a text is toxic; each n-gram counts once."""
        hits = ngrams(text)
        hits = np.unique(hits[self.weights[hits] != 0])
        return float(1 / (1 + np.exp(-(self.bias + self.weights[hits].sum(dtype=np.float64)))))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the task's texts of either label that hold it."""
    counts, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            counts[label, np.unique(ngrams(text.as_py()))] += 1
            texts[label] += 1
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1)), pa.array(np.append(counts[0, held], texts[0])),
         pa.array(np.append(counts[1, held], texts[1]))], names=["feature", "clean", "toxic"])


def drawn(labels: DataFrame, most_rows: int = 8_000) -> DataFrame:
    """About ``most_rows`` rows of ``labels`` (all, if fewer), drawn by a hash of their columns.

    Drawn from keys and labels alone, the sample is small enough to be sent to
    the texts, which then need not move.
    """
    share = min(most_rows / max(labels.count(), 1), 1)
    # Hashes are even over all signed 64-bit numbers.
    return labels.where(F.xxhash64(*labels.columns) <= int(share * 2**64) - 2**63 - 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   most_rows: int = 8_000) -> DataFrame:
    """The texts of a bounded sample of ``labels`` (``key`` and ``label``, 0 or 1; other rows are left out)."""
    sample = drawn(labels.where("label in (0, 1)").select(key, "label"), most_rows)
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", used: int = 4_096,
                 penalty: float = 0.01) -> ToxicityModel:
    """Fits the classifier on ``labelled`` texts (label 0 or 1; other rows are left out).

    All rows are used; ``labelled_texts`` draws a sample of bounded size.  A
    feature's log-count ratio compares the shares of toxic and clean texts that
    hold it; the ``used`` features that tell the labels apart best (by likelihood
    ratio) enter a logistic regression, scaled by their ratio.
    Without rows of both labels the model gives every text the share of toxic
    rows, 0.0 when there are none.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    rows = write_once(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))
    counted = (rows.mapInArrow(_document_counts, "feature long, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counted = write_once(counted)
    total = counted.where("feature = -1").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    weights = np.zeros(FEATURES, np.float32)
    if not clean or not toxic:
        return ToxicityModel(weights, 40.0 if toxic else -40.0)

    p, q = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    both = (F.col("toxic") + F.col("clean") + 2) / (toxic + clean + 4)

    def gain(share, n):
        return n * (share * F.log(share / both) + (1 - share) * F.log((1 - share) / (1 - both)))

    best = (counted.where("feature >= 0").withColumn("ratio", F.log(p / q))
            .withColumn("gain", gain(p, toxic) + gain(q, clean))
            .orderBy(F.col("gain").desc(), "feature").limit(used).select("feature", "ratio").collect())
    features = np.array([r["feature"] for r in best])
    ratio = np.zeros(FEATURES, np.float32)
    ratio[features] = [r["ratio"] for r in best]
    place = np.zeros(FEATURES, np.int64)
    place[features] = np.arange(len(features))

    @F.udf(VectorUDT())
    def scaled(value):
        hits = ngrams(value)
        hits = np.unique(hits[ratio[hits] != 0])
        order = np.argsort(place[hits])
        return SparseVector(len(features), place[hits][order], ratio[hits][order].astype(float))

    # Both labels weigh the same, so rare toxic texts are not given up for the many clean ones.
    weight = F.when(F.col("label") == 1, (clean + toxic) / (2 * toxic)).otherwise((clean + toxic) / (2 * clean))
    vectors = write_once(rows.select(scaled("text").alias("features"), F.col("label").cast("double"),
                                     weight.alias("weight")))
    fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=60, weightCol="weight").fit(vectors)
    weights[features] = np.array(fitted.coefficients) * ratio[features]
    return ToxicityModel(weights, float(fitted.intercept))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the toxicity ``score`` of every whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def scores(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(score, scores(F.col(text)))
