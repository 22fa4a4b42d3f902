"""Seeded sampling queries against their reference SQL, plus quota properties."""

import math

import pytest
from pyspark.sql import functions as F

from pulmo.operators import sampling as sa
from pulmo.plans import sampling
from tests.sql_check import assert_same

PAIRS = {
    "stratified_split": (sampling.stratified_split, sampling.STRATIFIED_SPLIT_SQL),
    "balance_classes": (sampling.balance_classes, sampling.BALANCE_CLASSES_SQL),
    "build_training_sets": (sampling.build_training_sets, sampling.BUILD_TRAINING_SETS_SQL),
    "patient_level_split": (sampling.patient_level_split, sampling.PATIENT_LEVEL_SPLIT_SQL),
    "random_rows": (sampling.random_rows, sampling.RANDOM_ROWS_SQL),
    "assign_batches": (sampling.assign_batches, sampling.ASSIGN_BATCHES_SQL),
    "patient_split_profile": (sampling.patient_split_profile, sampling.PATIENT_SPLIT_PROFILE_SQL),
    "patient_leakage_report": (sampling.patient_leakage_report, sampling.PATIENT_LEAKAGE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir), sql, data_dir)


def test_quotas_exact_and_partition_independent(spark):
    rows = [(f"s{i:03d}", 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "image_index string, target int")
    a = sa.stratified_split(df, "target", "image_index", 7)
    b = sa.stratified_split(df.repartition(13), "target", "image_index", 7)
    got = {(r["split"], r["target"]): r["n"] for r in a.groupBy("split", "target").agg(F.count("*").alias("n")).collect()}
    assert got == {("val", 1): 2, ("val", 0): 18, ("train", 1): 8, ("train", 0): 72}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    bal = sa.balance_classes(a, 7)
    sizes = {r["split"]: r["n"] for r in bal.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"train": 16, "val": 10}


def test_too_few_negatives_keeps_all(spark):
    rows = [(f"s{i}", "val", 1) for i in range(3)] + [(f"n{i}", "val", 0) for i in range(5)]
    df = spark.createDataFrame(rows, "image_index string, split string, target int")
    assert sa.balance_classes(df, 1).count() == 8


def test_batches_cover_each_epoch_once(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(70)], "image_index string")
    b = sa.assign_batches(df, 3, "image_index", epochs=3, batch_size=32).collect()
    for e in (1, 2, 3):
        rows = [r for r in b if r["epoch"] == e]
        assert sorted(r["image_index"] for r in rows) == sorted(f"k{i}" for i in range(70))
        sizes = sorted(sum(1 for r in rows if r["batch_id"] == i) for i in range(math.ceil(70 / 32)))
        assert sizes == [6, 32, 32]
    order = lambda e: [r["image_index"] for r in sorted((r for r in b if r["epoch"] == e), key=lambda r: r["batch_id"])]
    assert order(1) != order(2)


def test_split_profile_totals(spark, sf_small):
    from pulmo.plans.common import studies
    from pulmo.plans.files import png_files
    prof = sampling.split_profile(spark, sf_small).collect()
    sets = sampling.training_sets(studies(spark, sf_small), png_files(spark, sf_small))
    s = sets.join(studies(spark, sf_small).select("image_index", "patient_age", "patient_gender"), "image_index")
    for split in ("train", "val"):
        part = s.where(F.col("split") == split)
        ages = [r.patient_age for r in part.where("patient_age <= 100").collect()]
        hist = sorted((r.bin, r.lower, r.upper, r.n) for r in prof if r.split == split and r.measure == "age")
        assert [h[0] for h in hist] == list(range(1, 11))
        assert sum(h[3] for h in hist) == len(ages)
        assert hist[0][1] == min(ages) and hist[-1][2] == max(ages)
        genders = {r.value: r.n for r in prof if r.split == split and r.measure == "gender"}
        want = {}
        for r in part.where("patient_gender is not null").collect():
            want[r.patient_gender] = want.get(r.patient_gender, 0) + 1
        assert genders == want


def test_validation_batches_of_256(spark, sf_small):
    b = sampling.assign_batches(spark, sf_small, split="val", epochs=2)
    sizes = [r.n for r in b.groupBy("epoch", "batch_id").agg(F.count("*").alias("n")).collect()]
    val = sampling.build_training_sets(spark, sf_small).where("split = 'val' and path is not null").count()
    assert sum(sizes) == 2 * val and max(sizes) <= 256
