"""The command line resolves plan functions by name and writes their result."""

import os
import tempfile

import pytest

from pulmo.__main__ import available, main


def test_lists_queries():
    names = available()
    assert "metadata.adult_target_label_combinations" in names
    assert "evaluation.roc_auc" in names
    assert not any(n.split(".")[1].startswith("run_") for n in names)
    assert len(names) >= 80


def test_runs_a_query(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "top")
    assert main(["metadata.adult_target_label_combinations", "--data", sf_small, "--out", out], spark) == 0
    assert spark.read.parquet(out).columns == ["rank", "labels", "n"]
    with pytest.raises(SystemExit):
        main(["metadata.no_such_query", "--data", sf_small, "--out", out + "2"], spark)
