"""Pixel statistics per station and distances between intensity distributions, by hand."""

import datetime

import numpy as np
import pytest
from pulmo.plans.pixels import histogram_distances


def test_histogram_distances(spark):
    rows = [("a", 30, 2), ("a", 40, 2), ("b", 30, 1), ("b", 50, 1), ("c", 30, 50), ("c", 40, 50)]
    got = {(r.cohort_a, r.cohort_b): (r.distance, r.max_gap) for r in histogram_distances(
        spark.createDataFrame(rows, "cohort string, intensity int, n long")).collect()}
    assert got == {("a", "b"): (5.0, 0.5), ("a", "c"): (0.0, 0.0), ("b", "c"): (5.0, 0.5)}
