"""Audits of logged runs against their reference SQL and hand-made rows."""

import pytest

from pulmo.plans import audits
from tests.sql_check import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(audits.evaluate_unseen_patients, audits.EVALUATE_UNSEEN_PATIENTS_SQL),
                                     (audits.find_suspect_labels, audits.FIND_SUSPECT_LABELS_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_suspect_labels_by_hand(spark):
    """Run 1 doubts c (as high as its mean positive) and b (below its mean negative); run 2 has one class only."""
    cleaned = spark.createDataFrame([("a", 1, ["X"], 1), ("b", 2, ["X"], 1), ("c", 3, [], 0), ("d", 4, [], 0), ("e", 5, None, None)],
                                    "image_index string, patient_id long, labels array<string>, target int")
    scored = spark.createDataFrame([(1, "a", 0.9), (1, "b", 0.1), (1, "c", 0.4), (1, "c", 0.6), (1, "d", 0.2), (1, "e", 1.0),
                                    (2, "c", 1.0), (2, "d", 0.0)], "run_id long, image_index string, score double")
    rows = {r["image_index"]: (r["runs"], r["doubts"], round(r["mean_score"], 9))
            for r in audits.suspect_labels(scored, cleaned).collect()}
    assert rows == {"b": (1, 1, 0.1), "c": (2, 1, 0.75)}
