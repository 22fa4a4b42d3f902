"""A stored classifier that scores the prepared image itself: one weight for each model input, and a sigmoid."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulmo.operators.modeling import CHANNELS, MODEL_SIZE, prepare

KIND = "pixel-weights"


@dataclass
class PixelModel:
    """``weights`` by row, column and channel; inputs are prepared as ``normalization`` and ``resize`` say."""

    weights: np.ndarray
    bias: float
    normalization: str = "standardize"
    resize: str = "bilinear"

    def score(self, pixels: np.ndarray, height: int, width: int) -> float:
        inputs = prepare(pixels, height, width, self.normalization, self.resize, np.float64)
        # The exponent is bounded, so no score overflows on its way to 0.
        return float(1 / (1 + np.exp(min(-(self.bias + (inputs * self.weights).sum()), 700.0))))


def save_pixel_model(spark: SparkSession, model: PixelModel, path: str) -> None:
    """Writes structure/ (JSON) and weights/ (Parquet rows of the weights other than 0)."""
    structure = {"type": KIND, "input": list(model.weights.shape), "normalization": model.normalization,
                 "resize": model.resize, "bias": model.bias}
    spark.createDataFrame([(json.dumps(structure),)], "value string").coalesce(1).write.text(f"{path}/structure")
    flat = model.weights.ravel()
    rows = [(int(i), float(flat[i])) for i in np.flatnonzero(flat)]
    spark.createDataFrame(rows, "position int, value double").write.parquet(f"{path}/weights")


def load_pixel_model(spark: SparkSession, path: str) -> PixelModel:
    """The model that ``save_pixel_model`` wrote; its size is fixed by the input's."""
    structure = json.loads(spark.read.text(f"{path}/structure").first()["value"])
    weights = np.zeros(MODEL_SIZE * MODEL_SIZE * CHANNELS)
    for row in spark.read.parquet(f"{path}/weights").collect():
        weights[row["position"]] = row["value"]
    return PixelModel(weights.reshape(structure["input"]), float(structure["bias"]), structure["normalization"], structure["resize"])


def pixel_scores(images: DataFrame, model: PixelModel) -> DataFrame:
    """Replaces ``pixels`` by the model's ``score`` on every image row (columns height, width, pixels).

    Images are prepared and scored where they are; rows without pixels get a null
    score.  The model is sent to each executor once.
    """
    shared = images.sparkSession.sparkContext.broadcast(model)
    fields = [f for f in images.schema.fields if f.name != "pixels"]

    def run(batches):
        model = shared.value
        for batch in batches:
            sizes = zip(batch.column("height").to_pylist(), batch.column("width").to_pylist())
            scores = [model.score(p.values.to_numpy(zero_copy_only=False), h, w) if p.is_valid else None
                      for p, (h, w) in zip(batch.column("pixels"), sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in fields] + [pa.array(scores, pa.float64())],
                                             names=[*(f.name for f in fields), "score"])

    return images.mapInArrow(run, T.StructType([*fields, T.StructField("score", T.DoubleType())]))
