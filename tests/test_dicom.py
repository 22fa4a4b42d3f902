"""DICOM reading and the acceptance gate, on files the test builds."""

import datetime

import numpy as np
import pyarrow as pa
import pytest
from pulmo.operators.pixel_model import PixelModel, save_pixel_model
from pulmo.plans.models import run_screen_dicoms
from pulmo.sources.tables import FILES
from tests.dicom_builder import build


def _files(spark, items):
    ts = datetime.datetime(2026, 2, 1)
    return spark.createDataFrame([(p, ts, len(b), b) for p, b in items], FILES)


def test_screening_with_a_saved_model_reports_rejected_files(spark, tmp_path):
    """Hand-made images: a bright middle scores high, an even image 0.5; no image is parsed twice."""
    weights = np.zeros((224, 224, 3))
    weights[112, 112, 0] = 2.0
    save_pixel_model(spark, PixelModel(weights, 0.0), str(tmp_path / "model"))
    middle = np.full((3, 3), 10)
    middle[1, 1] = 19
    files = _files(spark, [("/incoming/dx01/000/a.dcm", build(pixels=middle)), ("/incoming/dx01/000/a2.dcm", build(pixels=middle)),
                           ("/incoming/dx01/000/even.dcm", build(pixels=np.full((5, 4), 7), bits=16)),
                           ("/incoming/dx01/000/b.dcm", build(modality="CT")),
                           ("/incoming/dx01/000/c.dcm", b"not dicom, made up for the test")])
    rows = {r.path.rsplit("/", 1)[1]: r for r in run_screen_dicoms(files, str(tmp_path / "model"), str(tmp_path)).collect()}
    # The middle is 19 where the mean is 11 and the deviation the root of 8.  Output 112 lies 1/149 of a pixel off the
    # centre of the middle one in both directions, so it takes that share of its neighbours.
    off = (112.5 * 3 / 224 - 0.5) - 1
    value = (10 + 9 * (1 - off) ** 2 - 11) / np.sqrt(8)
    assert rows["a.dcm"].score == pytest.approx(1 / (1 + np.exp(-2 * value)), rel=1e-12)
    assert rows["a2.dcm"].score == rows["a.dcm"].score and rows["a.dcm"].decision == "positive"
    assert rows["even.dcm"].score == 0.5
    assert rows["b.dcm"].score is None and rows["b.dcm"].decision is None
    rejected = {r.path.rsplit("/", 1)[1]: r for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    assert set(rejected) == {"b.dcm", "c.dcm"}
    assert (rejected["b.dcm"].modality, rejected["b.dcm"].reject_reason) == ("CT", "modality")
    assert (rejected["c.dcm"].error, rejected["c.dcm"].reject_reason) == ("not_dicom", "unreadable")
