"""Random affine augmentation of training images, one copy per image and epoch.

Parameters are drawn from the portable hash of (seed, epoch, image), so they
are reproducible and independent of partitioning, and are kept as columns.
The warp itself (inverse mapping, nearest sampling, edges filled from the
nearest pixel) runs in Python tasks over Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.functions.hashing import HASH_BITS, portable_hash

# Augmentation ranges: horizontal flip, shifts as a share of the size,
# rotation and shear in degrees, zoom factor per axis.
SHIFT = 0.1
ROTATION = 20.0
SHEAR = 0.1
ZOOM = (0.9, 1.1)
PARAMS = ["flip", "shift_x", "shift_y", "rotation", "shear", "zoom_x", "zoom_y"]


def _uniform(seed, name: str, key) -> Column:
    return portable_hash(f"{seed}/aug/{name}", key) / float(2 ** HASH_BITS)


def _drawn(seed, key: Column, epoch: Column) -> list[Column]:
    """The parameters of the copy of image ``key`` in ``epoch``, named as in PARAMS."""
    k = F.concat(epoch.cast("string"), F.lit(":"), key)
    return [
        (_uniform(seed, "flip", k) < 0.5).alias("flip"),
        ((_uniform(seed, "tx", k) * 2 - 1) * SHIFT).alias("shift_x"),
        ((_uniform(seed, "ty", k) * 2 - 1) * SHIFT).alias("shift_y"),
        ((_uniform(seed, "rot", k) * 2 - 1) * ROTATION).alias("rotation"),
        ((_uniform(seed, "shear", k) * 2 - 1) * SHEAR).alias("shear"),
        (ZOOM[0] + _uniform(seed, "zx", k) * (ZOOM[1] - ZOOM[0])).alias("zoom_x"),
        (ZOOM[0] + _uniform(seed, "zy", k) * (ZOOM[1] - ZOOM[0])).alias("zoom_y")]


def with_parameters(images: DataFrame, seed, epochs: int, key: str = "image_index") -> DataFrame:
    """One row per (image, epoch 1..epochs) with its drawn parameters."""
    e = images.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))))
    return e.select("*", *_drawn(seed, F.col(key), F.col("epoch")))


def drawn_copies(seed, epochs: int, key: str = "image_index") -> Column:
    """The epoch and parameters of every copy of an image, as one array."""
    return F.transform(F.sequence(F.lit(1), F.lit(int(epochs))),
                       lambda e: F.struct(e.alias("epoch"), *_drawn(seed, F.col(key), e)))


def warp(img: np.ndarray, flip: bool, shift_x: float, shift_y: float, rotation: float, shear: float,
         zoom_x: float, zoom_y: float) -> np.ndarray:
    """The affine copy of one grey image; identity parameters return it unchanged."""
    h, w = img.shape
    src = img[:, ::-1] if flip else img
    th, sh = np.deg2rad(rotation), np.deg2rad(shear)
    rot = np.array([[np.cos(th), -np.sin(th)], [np.sin(th), np.cos(th)]])
    shr = np.array([[1.0, -np.sin(sh)], [0.0, np.cos(sh)]])
    zoom = np.diag([zoom_y, zoom_x])
    m = rot @ shr @ zoom
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.mgrid[0:h, 0:w]
    pts = np.stack([yy.ravel() - cy, xx.ravel() - cx])
    sy, sx = m @ pts
    sy = np.clip(np.rint(sy + cy - shift_y * h), 0, h - 1).astype(int)
    sx = np.clip(np.rint(sx + cx - shift_x * w), 0, w - 1).astype(int)
    return src[sy, sx].reshape(h, w)


def augment(images: DataFrame, seed, epochs: int = 10, key: str = "image_index",
            keep=("path",)) -> DataFrame:
    """Images (key, height, width, pixels) with drawn parameters and ``augmented``
    pixels for each epoch; the ``keep`` columns are carried through."""
    cols = ["epoch", key, *keep, "height", "width", *PARAMS]
    p = with_parameters(images, seed, epochs, key).select(*cols, "pixels")
    fields = [f for f in p.schema.fields if f.name != "pixels"]
    schema = T.StructType(fields + [T.StructField("augmented", T.ArrayType(T.IntegerType()))])

    def run(batches):
        for b in batches:
            hs, ws = b.column("height").to_pylist(), b.column("width").to_pylist()
            params = [b.column(c).to_pylist() for c in PARAMS]
            px = b.column("pixels")
            out = []
            for i in range(b.num_rows):
                img = np.asarray(px[i].values.to_numpy(zero_copy_only=False)).reshape(hs[i], ws[i])
                out.append(warp(img, *[v[i] for v in params]).ravel().astype(np.int32))
            offsets = np.concatenate([[0], np.cumsum([len(o) for o in out])]).astype(np.int32)
            values = np.concatenate(out) if out else np.array([], np.int32)
            arrays = [b.column(f.name) for f in fields]
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    return p.mapInArrow(run, schema)
