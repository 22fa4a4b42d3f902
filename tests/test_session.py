"""Job folders live under the shared checkpoint folder and are new for every run."""

from pulmo.session import checkpoint_root, cut_lineage, job_dir


def test_job_dirs_are_fresh_and_shared(spark):
    root = checkpoint_root(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(root + "/pulmo/x/") and b.startswith(root + "/pulmo/x/")


def test_cut_lineage_round_trip(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    back = cut_lineage(df)
    assert sorted(map(tuple, back.collect())) == [(i, 2 * i) for i in range(10)]
    assert back.inputFiles() and all(f.endswith(".parquet") for f in back.inputFiles())
