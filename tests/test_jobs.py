"""Reruns and restarts of the writing jobs, and curves over crowded scores."""

import datetime
import os

import numpy as np

from pulmo.operators import evaluation as ev
from pulmo.plans import cleaning, files
from pulmo.plans.common import study_entries
from pulmo.sources import png
from pulmo.sources.tables import FILES


def test_cleaning_rerun_replaces_what_readers_see(spark, odd_dir, tmp_path):
    out = str(tmp_path / "clean")
    entries = study_entries(spark, odd_dir)
    first = cleaning.run_clean_study_metadata(entries, out)
    assert sorted(map(str, cleaning.published(spark, out).collect())) == sorted(map(str, first.collect()))
    kept = first.orderBy("image_index").first().image_index
    cleaning.run_clean_study_metadata(entries.where(entries.image_index == kept), out)
    assert [r.image_index for r in cleaning.published(spark, out).collect()] == [kept]


def test_cleaning_quarantine_and_report(spark, odd_dir, tmp_path):
    out = str(tmp_path / "clean")
    entries = study_entries(spark, odd_dir)
    base = entries.where("image_index is not null").dropDuplicates(["image_index"]).orderBy("image_index").limit(3).collect()
    other = base[1].asDict() | {"follow_up": 977}
    rows = [tuple(base[0])] * 3 + [tuple(base[1]), tuple(other.values()), tuple(base[2])]
    studies = cleaning.run_clean_study_metadata(spark.createDataFrame(rows, entries.schema), out)
    assert sorted(r.image_index for r in studies.collect()) == [base[0].image_index, base[2].image_index]
    quarantine = cleaning.published(spark, out, "quarantine").collect()
    assert len(quarantine) == 2 and {r.image_index for r in quarantine} == {base[1].image_index}
    assert cleaning.published(spark, out, "report").first().asDict() == {"exact_repeats_removed": 2, "keys_quarantined": 1}


def test_image_ingest_resumes_after_a_stop_before_its_first_commit(spark, tmp_path):
    out = str(tmp_path / "ingest")
    os.makedirs(f"{out}/decoded/_temporary/0")
    now = datetime.datetime(2026, 3, 1)
    image = png.encode_png(np.eye(4, dtype=np.uint8))
    table = spark.createDataFrame([("/a/x.png", now, len(image), image), ("/a/y.png", now, 3, b"bad")], FILES)
    for _ in range(2):
        assert [r.path for r in files.run_ingest_png(table, out).collect()] == ["/a/x.png"]
        assert [r.path for r in files.png_quarantine(out, spark).collect()] == ["/a/y.png"]


def test_crowded_scores_spread_over_ranges(spark):
    rng = np.random.default_rng(3)
    scores = np.concatenate([rng.uniform(0, 0.001, 4000), [0.5, 0.9]])
    labels = (rng.uniform(size=len(scores)) < 0.3).astype(int)
    df = spark.createDataFrame([("r", float(s), int(y)) for s, y in zip(scores, labels)], "g string, score double, label int")
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ev.score_ranges(df, ["g"]).groupBy("_b").count().collect()]
        counts = ev.score_counts(df, ["g"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert len(sizes) == 8 and max(sizes) < 2 * len(scores) / 8
    order = np.argsort(-scores)
    tp = dict(zip(scores[order], np.cumsum(labels[order])))
    assert all(r.tp == tp[r.score] and r.tp + r.fp == (scores >= r.score).sum() for r in counts)
