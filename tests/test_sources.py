"""Readers: schema validation and the CSV export dialects."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pulmo.sources import metadata, tables


def test_missing_or_mistyped_column_fails(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-")
    t = tables.load(spark, sf_small, "study_entries")
    t.drop("view_position").write.parquet(os.path.join(out, "study_entries.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.load(spark, out, "study_entries")
    out2 = tempfile.mkdtemp(prefix="run-")
    t.withColumn("patient_age", F.col("patient_age").cast("string")).write.parquet(
        os.path.join(out2, "study_entries.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        tables.load(spark, out2, "study_entries")


@pytest.mark.parametrize("dialect,name,headers", [
    ("full", "study_entries", metadata.FULL_CSV_HEADERS),
    ("sample", "sample_entries", metadata.SAMPLE_CSV_HEADERS),
])
def test_csv_round_trip(spark, odd_dir, dialect, name, headers):
    src = tables.load(spark, odd_dir, name)
    out = tempfile.mkdtemp(prefix="run-") + "/csv"
    src.toDF(*headers).write.option("header", True).csv(out)
    back = metadata.read_metadata_csv(spark, out, dialect)
    assert back.schema == src.schema
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    got = sorted(map(key, back.collect()))
    want = sorted(map(key, src.collect()))
    assert got == want
