"""Queries over tables of a few hand-made rows, with results worked out by hand."""

import datetime

import numpy as np
import pytest

from pulmo.operators import evaluation as ev
from pulmo.plans import metadata, pixels
from pulmo.sources import png
from pulmo.sources.metadata_files import accepted_records, parse_metadata_files
from pulmo.sources.tables import FILES, STUDY_ENTRIES
from tests.dicom_builder import build

NOW = datetime.datetime(2026, 3, 1)


def _store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _study(image_index, patient):
    return (image_index, "Mass", 0, patient, 50, "F", "PA", 10, 10, 0.1, 0.1, None)


@pytest.fixture()
def stations(spark, tmp_path):
    files = [build(uid="1", patient_id="7"), build(uid="1", patient_id="7"), build(uid="2", patient_id="007"),
             build(uid="3", modality="CT", patient_id="8"), build(uid="4", position=None, patient_id="9"), b"made up, no DICOM"]
    _store(spark, tmp_path, "dicom_files", [(f"/incoming/dx1/{i}.dcm", NOW, len(f), f) for i, f in enumerate(files)], FILES)
    return _store(spark, tmp_path, "study_entries", [_study("a", 7), _study("a", 7), _study("b", 7), _study("c", 8)], STUDY_ENTRIES)


def test_image_histogram(spark, tmp_path):
    image = png.encode_png(np.array([[0, 0, 7], [255, 7, 0]], np.uint8))
    data = _store(spark, tmp_path, "png_files", [("/d/a.png", NOW, len(image), image), ("/d/b.png", NOW, 3, b"bad")], FILES)
    rows = pixels.image_histogram(spark, data)
    assert {tuple(r[c] for c in rows.columns if c != "path") for r in rows.collect()} == {(0, 3), (7, 2), (255, 1)}


def test_empty_table_has_no_rows(spark, tmp_path):
    report = metadata.metadata_profile_report(spark, _store(spark, tmp_path, "study_entries", [], STUDY_ENTRIES)).collect()
    assert {r["measure"]: r["value"] for r in report}["raw_rows"] == 0


def test_infinite_threshold_is_the_furthest(spark):
    rows = [(1, t, 0.5, 0.5, 0.5) for t in (float("inf"), 0.3, float("-inf"))]
    curve = spark.createDataFrame(rows, "g int, threshold double, precision double, recall double, f1 double")
    assert ev.operating_point(curve, 0.35, ["g"]).first()["threshold"] == 0.3


def test_texts_that_only_start_like_numbers_are_rejected(spark):
    header = ("Image Index,Finding Labels,Follow-up #,Patient ID,Patient Age,Patient Gender,View Position,"
              "OriginalImage[Width,Height],OriginalImagePixelSpacing[x,y],")
    lines = [f"{spacing},Mass,0,7,50,F,PA,10,10,{spacing},0.1," for spacing in ("0.168", "1e-1", ".5", "0.168f", "NaN", "0.1d", "Infinity")]
    content = "\n".join([header, *lines]).encode()
    read = accepted_records(parse_metadata_files(spark.createDataFrame([("/exports/a.csv", NOW, len(content), content)], FILES)))
    assert {r["image_index"]: r["spacing_x"] for r in read.collect()} == {"0.168": 0.168, "1e-1": 0.1, ".5": 0.5}
