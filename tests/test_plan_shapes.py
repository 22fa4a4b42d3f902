"""Physical-plan properties that keep the jobs cheap at scale, read from explain()."""

import datetime
import re

import pytest

from pulmo.operators import linking
from pulmo.plans import cohorts, files, metadata
from pulmo.sources.tables import FILES


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_catalog_prunes_content_and_pushes_filter(spark, sf_small, capsys):
    plan = _plan(files.scan_image_catalog(spark, sf_small), capsys)
    assert "ReadSchema: struct<path:string,length:bigint>" in plan
    assert "StringEndsWith(path,.png)" in plan


def test_first_rows_limits_before_shuffle(spark, sf_small, capsys):
    plan = _plan(cohorts.first_rows_per_cohort(spark, sf_small), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_flagship_aggregates_partially_and_takes_top(spark, sf_small, capsys):
    plan = _plan(metadata.adult_target_label_combinations(spark, sf_small), capsys)
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 4


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """A stored file table of many partitions."""
    path = str(tmp_path_factory.mktemp("files") / "table")
    rows = [(f"/d/{i}.png", datetime.datetime(2026, 1, 1), 1, b"x") for i in range(3_000)]
    spark.createDataFrame(rows, FILES).repartition(16).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("slots", [1, 7, linking.SLOTS])
def test_files_are_chosen_exactly(spark, many_files, slots):
    wanted = spark.createDataFrame([(f"/d/{i}.png",) for i in range(0, 6_000, 30)] * 2, "path string")
    rows = linking.with_membership(many_files, wanted, slots=slots).collect()
    assert len(rows) == 3_000 and {r.path for r in rows if r.wanted} == {f"/d/{i}.png" for i in range(0, 3_000, 30)}


def test_choosing_files_moves_no_contents(spark, many_files, capsys):
    wanted = spark.createDataFrame([("/d/30.png",)], "path string")
    plan = _plan(linking.files_for_paths(many_files, wanted), capsys)
    exchanges = re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchanges and not any("content" in columns for columns in exchanges)
