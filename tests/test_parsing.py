"""Texts and files with the marks that real exports leave in them; all rows are made up for the tests."""

import csv
import datetime
import io
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulmo.functions import ages, labels
from pulmo.operators import evaluation, profiling
from pulmo.sources import metadata_files, png
from pulmo.sources.metadata import FULL_CSV_HEADERS
from pulmo.sources.tables import FILES, load


def test_age_text_takes_no_trailing_newline(spark):
    rows = spark.createDataFrame([("058Y",), ("058Y\n",), ("013M",), (None,)], "patient_age string")
    assert [r[0] for r in rows.select(ages.parse_age_text()).collect()] == [58, None, 1, None]


def test_labels_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([(" Edema|\tPneumonia\n",), ("No Finding|",), ("|",)], "finding_labels string")
    assert [r[0] for r in rows.select(labels.label_tokens()).collect()] == [["Edema", "Pneumonia"], ["No Finding"], []]


def test_positions_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(50_000).select(F.format_string("%08d", F.pmod(F.col("id") * 7919, F.lit(50_000))).alias("v"))
        placed = profiling.ordered_position(rows, "v")
        assert placed.where(F.col("v").cast("int") + 1 != F.col("position")).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_operating_point_takes_the_exact_nearest_threshold(spark):
    rows = [(1, 0.3499999998, 0.1), (1, 0.35, 0.2), (2, 0.36, 0.3), (2, 0.34, 0.4)]
    f1 = spark.createDataFrame(rows, "run int, threshold double, f1 double").withColumn(
        "precision", F.lit(0.5)).withColumn("recall", F.lit(0.5))
    found = evaluation.operating_point(f1, group=["run"]).orderBy("run").collect()
    assert [r["threshold"] for r in found] == [0.35, 0.34]


@pytest.mark.parametrize("height,width", [(6, 9), (9, 1), (1, 9), (40, 33)])
def test_png_filters_are_undone(height, width):
    draw = np.random.default_rng(height * width)
    pixels, kinds = draw.integers(0, 256, (height, width)), draw.integers(0, 5, height)
    padded = np.zeros((height + 1, width + 1), int)
    padded[1:, 1:] = pixels
    rows = np.empty((height, width + 1), np.uint8)
    for y in range(height):
        left, up, corner = padded[y + 1, :-1], padded[y, 1:], padded[y, :-1]
        guesses = np.stack([left, up, corner])
        nearest = np.abs(left + up - corner - guesses).argmin(axis=0)
        guess = [0 * left, left, up, (left + up) // 2, guesses[nearest, np.arange(width)]][kinds[y]]
        rows[y] = [kinds[y], *((pixels[y] - guess) % 256)]
    assert (png._unfilter(rows.reshape(-1), height, width) == pixels).all()


def _files(spark, contents):
    now = datetime.datetime(2026, 7, 1)
    return spark.createDataFrame([(f"/exports/{i}.csv", now, len(c), c) for i, c in enumerate(contents)], FILES)


def test_delivered_csv_keeps_values_as_written(spark):
    header = ",".join(FULL_CSV_HEADERS)
    good = '"a ,""b""\n1.png", Edema| ,1,2,58,"",,10,20,0.1,0.2,\r\n'
    bad = "b.png,x,one,2,58,M,PA,10,20,0.1,0.2,\nc.png,x,1\n"
    parsed = metadata_files.parse_metadata_files(_files(spark, [f"{header}\n{good}{bad}".encode(), b"", b"a,b\n1,2", b"\xff"]))
    row, = metadata_files.accepted_records(parsed).collect()
    assert row[1:] == ("full", 'a ,"b"\n1.png', " Edema| ", 1, 2, "58", "", None, 10, 20, 0.1, 0.2)
    reasons = {(r["path"][9], r["reason"]): r["records"] for r in metadata_files.rejected_records(parsed).collect()}
    assert reasons == {("0", "not_a_number"): 1, ("0", "field_count"): 1, ("1", "empty_file"): 1,
                       ("2", "other_header"): 1, ("3", "not_utf8"): 1}


def test_records_after_a_rejected_one_are_read(spark):
    # Made-up records; the quotes of two are broken on purpose.
    rest = ",x,1,2,58,M,PA,10,20,0.1,0.2,"
    long = "y" * 200_000
    names = ["a", '"b"z', "c", '"d', "e", f'"{long}"', '"f\n1"', "g"]
    content = "\n".join([",".join(FULL_CSV_HEADERS), *[name + rest for name in names]])
    parsed = metadata_files.parse_metadata_files(_files(spark, [content.encode()])).cache()
    read = [r["image_index"] for r in metadata_files.accepted_records(parsed).collect()]
    assert read == ["a", "c", "e", long, "f\n1", "g"]
    assert [r[1:] for r in metadata_files.rejected_records(parsed).collect()] == [("bad_quotes", 2)]


def test_study_export_reads_back_from_csv(spark, odd_dir):
    stored = load(spark, odd_dir, "study_entries")
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL)
    writer.writerow(FULL_CSV_HEADERS)
    writer.writerows(stored.collect())
    read = metadata_files.accepted_records(metadata_files.parse_metadata_files(_files(spark, [out.getvalue().encode()])))
    read = read.drop("path", "dialect").withColumn("patient_age", F.col("patient_age").cast("int"))
    stored = stored.drop("unnamed_11")
    assert read.exceptAll(stored.select(read.columns)).count() == 0 and read.count() == stored.count()


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    from pulmo.streaming.png_ingest import stream_ingest_png

    files = load(spark, sf_small, "png_files").limit(40)
    files.repartition(3).write.parquet(f"{tmp_path}/png_files.parquet")
    streamed = stream_ingest_png(spark, str(tmp_path))
    whole = png.images(png.decode_png_files(spark.read.parquet(f"{tmp_path}/png_files.parquet")))
    assert streamed.count() == whole.count() > 0
    assert streamed.exceptAll(whole.select(streamed.columns)).count() == 0
