"""Mined hard negatives against all pairs; all vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulmo.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string, block int"


def _all_pairs(rows, asks, positives=5, negatives=10):
    used = [(r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows
            if r[0] is not None and r[2] is not None and r[1] is not None
            and all(x is not None and math.isfinite(x) for x in r[1])]
    found = []
    for anchor, vector, label in used:
        if not asks(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in used if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def _vectors():
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(4, 12))
    rows = []
    for i in range(700):
        v = centres[i % 4] * 0.5 + draw.normal(size=12) * 0.4
        rows.append((i, [float(np.float32(x)) for x in v], None if i % 41 == 0 else int(draw.integers(0, 3)), "x", 1))
    same = rows[50][1]
    rows += [(1000 + i, same, i % 3, None, None) for i in range(300)]
    return rows + [(2000, None, 1, "", 0), (2001, [1.0, None] * 6, 1, "", 0), (2002, [math.nan] * 12, 1, "", 0),
                   (2003, [math.inf] * 12, 1, "", 0), (None, same, 1, "", 0), (2010, [0.5, 0.5], 1, "", 0), (2020, [], 2, "", 0),
                   (2030, [0.0] * 12, 2, "", 0), (2040, same, 99, "", 0)]


@pytest.fixture(params=[16_384, 7], ids=["one part", "many parts"])
def part(request, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART", request.param)


def test_hard_negatives_equal_all_pairs(spark, part):
    rows = _vectors()
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(6), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = _all_pairs(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000 and sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(10, [0.5, 0.5], 1, "", 0)], [(1, [0.5], 1, "", 0), (3, [0.5], 2, "", 0)]])
def test_few_rows_have_no_negatives(spark, rows):
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows_count_one_by_one(spark):
    rows = [(10, [1.0], 1, "", 0), (11, [1.0], 1, "", 0), (12, [0.5], 2, "", 0), (12, [0.5], 2, "", 0)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 10)
    assert sorted(map(tuple, found.collect())) == [(10, 11, r, 12, 65536, 32768) for r in (1, 2)]


def test_zone_maps_bound_every_score():
    draw = np.random.default_rng(2)
    anchors, rows = draw.integers(-200, 200, (30, 8)), draw.integers(-200, 200, (40, 8))
    low, high = hard_negatives.bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (low[:, 0] <= scores.min(axis=1)).all() and (high[:, 0] >= scores.max(axis=1)).all()


def test_distant_blocks_are_not_read(spark):
    """Two clusters on opposite sides: the windows of an anchor lie in blocks of its own side."""
    rows = [(i, [1.0 if i % 2 else -1.0, (i % 7) / 100], i % 4, "", 0) for i in range(4_000)]
    table = hard_negatives.along_curve(hard_negatives.whole_vectors(
        spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1, "vec_id", "label", "embedding", 256))
    zones = table.mapInArrow(hard_negatives._zones, "block long, first long, last long, low array<long>, high array<long>")
    anchor = table.where("asks").select(F.lit(0).alias("number"), F.lit(0).cast("long").alias("part"), "label", "v",
                                        F.lit(False).alias("same"), F.lit(30_000).cast("long").alias("least"),
                                        F.lit(60_000).cast("long").alias("most"))
    needed = hard_negatives._meet(anchor, zones.withColumn("part", F.lit(0).cast("long")), hard_negatives._choose,
                                  "part long, block long").select("block").distinct()
    read = table.join(needed, "block")
    assert read.where("v[0] < 0").count() < 1_000 and zones.count() > needed.count()


def test_products_are_exact_beyond_floating_point():
    one, other = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 1, 1]])
    assert hard_negatives.products(one, other)[0, 0] == (2**30 + 1) ** 2 + 3
