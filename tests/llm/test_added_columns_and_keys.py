"""Keys without a keyword, cells of long names, mixes near their target, and clashing columns; all rows are made up."""

import base64

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pulmo.llm import hilbert_shards, mixing, secrets, tables, url_rules


def test_models_find_unannounced_keys_and_leave_ordinary_strings(spark):
    """Random strings stand for keys; none was seen in training."""
    draw = np.random.default_rng(5)
    letters = list(secrets.SYMBOLS[:62])
    keys = [base64.b64encode(draw.bytes(24)).decode() for _ in range(100)]
    keys += ["".join(draw.choice(letters, int(n))) for n in draw.integers(16, 40, 100)]
    words = ["tree", "stone", "river", "engine", "reader", "window", "memory", "account", "table", "value"]
    train = [" ".join(draw.choice(words, 400)) for _ in range(50)]
    model = secrets.fit_random_strings(secrets.labelled_strings(spark.createDataFrame([(t,) for t in train], "text string")))
    plain = ["_".join(draw.choice(words, 4)) for _ in range(100)]
    plain += ["".join(w.capitalize() for w in draw.choice(words, 4)) for _ in range(100)]
    plain += ["-" * 40, "=" * 20, "A" * 16, "1234567890123456", "2021-03-04-1234567890"]
    texts = spark.createDataFrame([(k, True) for k in keys] + [(p, False) for p in plain], "word string, key boolean")
    found = texts.select("key", F.size(secrets.secret_spans(F.concat(F.lit("see "), "word", F.lit(" here")), model)).alias("n"))
    shares = {r["key"]: r["share"] for r in found.groupBy("key").agg(F.avg((F.col("n") > 0).cast("int")).alias("share")).collect()}
    assert shares[True] >= 0.9 and shares[False] <= 0.01


def test_names_that_differ_late_get_their_own_cells(spark):
    names = [f"common_crawl_{x}" for x in "abcd"] * 5 + [None, "common_crawl_a"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    cell = hilbert_shards.quantised(rows, ["name"], 2)[0]
    cells = {r["name"]: r["cell"] for r in rows.select("name", cell.alias("cell")).distinct().collect()}
    assert cells == {None: 0, "common_crawl_a": 0, "common_crawl_b": 1, "common_crawl_c": 2, "common_crawl_d": 3}


def test_text_cells_equal_sorted_rows(spark):
    draw = np.random.default_rng(2)
    values = sorted(str(v) for v in draw.integers(0, 60, 500) ** 2)
    rows = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    wanted = sorted({values[-(-i * 500 // 16) - 1] for i in range(1, 16)} - {values[-1]})
    assert hilbert_shards.text_cuts(rows, "name", 16) == wanted


def test_mix_and_urls_survive_columns_of_their_own_names(spark):
    rows = [(i, "s", "one two three", 1.5, 2, 3, 4) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rate double, target int, copies int, source_size int")
    kept = corpus_pipeline.mix(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r)[1:] for r in kept.collect()} == {rows[0][1:]} and kept.count() == 8
    mixed = mixing.mix_sources(docs.withColumn("size", F.lit(3)), "source", "size", ["doc_id"])
    assert {(r["target"], r["copies"], r["rate"]) for r in mixed.collect()} == {(24.0, 1, 1.5)}
    pages = spark.createDataFrame([(f"http://a.net/{i}", "x", "y") for i in range(9)] + [(None, "x", "y")],
                                  "url string, mined string, tokens string")
    judged = url_rules.judge_urls(pages, {"net/": "block"})
    assert {(r["mined"], r["tokens"]) for r in judged.collect()} == {("x", "y")} and judged.count() == 10


def test_a_task_holds_one_python_worker(spark, monkeypatch):
    """Neither fitting the models nor ranking rows puts one Python step behind another."""
    frame, before = type(spark.range(0)), []
    step = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, *a, **b: before.append(_plan(df)) or step(df, *a, **b))
    docs = spark.createDataFrame([("some words of a text " * 30,)], "text string")
    secrets.fit_random_strings(secrets.labelled_strings(docs))
    assert len(before) == 2 and not any("MapInArrow" in plan for plan in before)


def test_ranks_need_no_python_worker(spark):
    ranked = tables.with_rank(spark.range(1000, numPartitions=7), [F.col("id").desc()])
    assert "ExistingRDD" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert "LogicalRDD" not in _plan(ranked)
    assert all(r["rank"] == 999 - r["id"] for r in ranked.collect())


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
