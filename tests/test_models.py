"""Model jobs: preparation, features, head training, persistence and the Newton fit."""

import datetime
import tempfile

import numpy as np
import pytest

from pulmo.operators import augment as aug
from pulmo.sources import png
from pulmo.sources.tables import FILES


def _images_df(spark, imgs):
    ts = datetime.datetime(2026, 3, 1)
    files = spark.createDataFrame([(p, ts, 0, png.encode_png(i)) for p, i in imgs.items()], FILES)
    return png.images(png.decode_png_files(files))


def _newton_numpy(x, y, l2):
    xt = np.hstack([x, np.ones((len(x), 1))])
    th = np.zeros(xt.shape[1])
    reg = np.diag([2 * l2] * x.shape[1] + [0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xt @ th))
        g = xt.T @ (p - y) / len(y) + reg @ th
        h = (xt * (p * (1 - p))[:, None]).T @ xt / len(y) + reg
        th = th - np.linalg.solve(h, g)
    return th


def test_augment_identity_and_double_flip():
    img = np.arange(30, dtype=np.int32).reshape(5, 6)
    assert np.array_equal(aug.warp(img, False, 0, 0, 0, 0, 1, 1), img)
    once = aug.warp(img, True, 0, 0, 0, 0, 1, 1)
    assert np.array_equal(once, img[:, ::-1])
    assert np.array_equal(aug.warp(once, True, 0, 0, 0, 0, 1, 1), img)


def test_augment_rows_per_epoch(spark):
    d = _images_df(spark, {"/d/images_001/i/a.png": np.full((8, 8), 7, dtype=np.uint8),
                           "/d/images_001/i/b.png": np.eye(8, dtype=np.uint8) * 200})
    out = aug.augment(d, 4, epochs=3).collect()
    assert len(out) == 6
    assert all(len(r["augmented"]) == 64 for r in out)
    assert {r["epoch"] for r in out} == {1, 2, 3}
    const = [r for r in out if r["path"].endswith("a.png")]
    assert all(set(r["augmented"]) == {7} for r in const)
