"""Hand-computed edge cases for single operators, on rows the tests build."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from pulmo.functions import ages, labels
from pulmo.operators import evaluation as ev
from pulmo.operators import history as hi
from pulmo.operators import pixels as px
from pulmo.operators import profiling, studies as st


def test_parse_age_text(spark):
    texts = ["058Y", "013M", "001D", "000M", "", "abc", "58", "04 Y", "0-1Y", "365D", "024m", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ages.parse_age_text("t")).collect()]
    assert got == [58, 1, 0, 0, None, None, None, None, None, 1, None, None]


def test_outliers_and_age_range(spark):
    df = spark.createDataFrame([(1, 100), (148, 148), (2, None)], "patient_id long, patient_age int")
    out = st.null_outlier_ages(df).orderBy("patient_id").collect()
    assert [(r.patient_id, r.patient_age) for r in out] == [(1, 100), (2, None), (148, None)]
    ages_df = spark.createDataFrame([(a,) for a in [17, 18, 119, 120, None]], "patient_age int")
    kept = sorted((r[0] for r in st.filter_age_range(ages_df).collect()), key=lambda v: (v is None, v))
    assert kept == [18, 119, None]


def test_token_and_substring_flags(spark):
    df = spark.createDataFrame([("a", "Lymphoedema"), ("b", "Edema_Mild"), ("c", "Edema| Effusion|"),
                                ("d", None)], "image_index string, finding_labels string")
    tok = {r.image_index: r.edema for r in st.multi_hot_labels(df, ["Edema"]).collect()}
    sub = {r.image_index: r.edema for r in st.multi_hot_labels(df, ["Edema"], match="substring").collect()}
    assert tok == {"a": 0, "b": 0, "c": 1, "d": None}
    assert sub == {"a": 0, "b": 1, "c": 1, "d": None}
    toks = df.select(labels.label_set().alias("s")).collect()
    assert toks[2].s == ["Edema", "Effusion"] and toks[3].s is None


def test_repeats_and_conflicts(spark):
    rows = [("x", "A", 1), ("x", "A", 1), ("y", "A", 1), ("y", "B", 1), ("z", None, None), ("z", None, None)]
    df = spark.createDataFrame(rows, "image_index string, finding_labels string, patient_age int")
    assert sorted(r.image_index for r in st.resolve_studies(df).collect()) == ["x", "z"]
    assert sorted(r.image_index for r in st.conflicting_rows(df).collect()) == ["y", "y"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    h = profiling.numeric_histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in h] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h2 = profiling.numeric_histogram(same, "v", 2).orderBy("bin").collect()
    assert (h2[0].lower, h2[-1].upper, sum(r.n for r in h2)) == (2.5, 3.5, 2)


def _counts_row(spark, values):
    counts = [0] * 256
    for v in values:
        counts[v] += 1
    return spark.createDataFrame([("p", "i.png", counts)], "path string, image_index string, counts array<bigint>")


def test_mask_mode_and_nearest(spark):
    m = px.mask_counts(_counts_row(spark, [20, 21, 249, 250])).first()
    assert (m.total, m.kept, m.dark, m.bright) == (4, 2, 1, 1)
    assert px.image_mode(_counts_row(spark, [50, 50, 30, 30])).first().mode == 30
    assert px.image_mode(_counts_row(spark, [0, 255, 10])).first().mode is None
    modes = spark.createDataFrame([("s1", 100), ("s2", 95)], "image_index string, mode int")
    got = {r.image_index: (r.predicted, r.distance) for r in
           px.nearest_mode(modes, [("Pneumonia", 110), ("Infiltration", 90)]).collect()}
    assert got == {"s1": ("Pneumonia", 10), "s2": ("Infiltration", 5)}


def test_checkpoint_and_early_stop(spark):
    losses = [0.60, 0.54, 0.55, 0.54, 0.58, 0.60, 0.57, 0.56, 0.59, 0.61]
    ts = datetime.datetime(2026, 1, 1)
    rows = [(1, e + 1, 0.5, v, 0.5, 0.5, ts + datetime.timedelta(hours=e)) for e, v in enumerate(losses)]
    # a restart re-logs epoch 3 later with another value, which replaces the first one
    rows.append((1, 3, 0.5, 0.53, 0.5, 0.5, ts + datetime.timedelta(days=2)))
    log = spark.createDataFrame(rows, "run_id long, epoch int, loss double, val_loss double, "
                                      "binary_accuracy double, val_binary_accuracy double, logged_at timestamp_ntz")
    m = {r.epoch: r for r in hi.mark_improvements(hi.resolve_epochs(log)).collect()}
    assert m[3].val_loss == 0.53 and m[3].improved and m[3].is_best
    s = hi.stopping(hi.mark_improvements(hi.resolve_epochs(log))).first()
    assert (s.best_epoch, s.stop_epoch, s.last_epoch) == (3, 10, 10)
    plain = log.where(~((F.col("epoch") == 3) & (F.col("val_loss") == 0.53)))
    s2 = hi.stopping(hi.mark_improvements(hi.resolve_epochs(plain))).first()
    assert (s2.best_epoch, s2.stop_epoch) == (2, 9)




def _scores(spark, labels_, scores):
    rows = [(1, 1, "val", f"i{k}", y, s) for k, (y, s) in enumerate(zip(labels_, scores))]
    return spark.createDataFrame(rows, "run_id long, epoch int, split string, image_index string, label int, "
                                       "score double")


@pytest.mark.parametrize("labels_,scores,auc,ap", [
    ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75, 0.833333),
    ([1, 0, 1, 0], [0.8, 0.8, 0.5, 0.2], 0.625, 0.583333),
])
def test_auc_and_average_precision(spark, labels_, scores, auc, ap):
    c = ev.score_counts(_scores(spark, labels_, scores))
    assert ev.roc_auc(c).first().auc == pytest.approx(auc)
    assert ev.average_precision(c).first().average_precision == pytest.approx(ap, abs=1e-6)
    pairs = [(p, n) for p, yp in zip(scores, labels_) if yp == 1 for n, yn in zip(scores, labels_) if yn == 0]
    assert ev.roc_auc(c).first().auc == pytest.approx(sum((p > n) + 0.5 * (p == n) for p, n in pairs) / len(pairs))


def test_decisions_at_threshold(spark):
    df = spark.createDataFrame([(0.32,), (0.3201,), (float("nan"),), (None,)], "score double")
    got = [r[0] for r in df.select(ev.decision(F.col("score"), 0.32)).collect()]
    assert got == [0, 1, None, None]


def test_operating_point_tie_takes_lower(spark):
    c = ev.score_counts(_scores(spark, [1, 0, 1, 0], [0.34, 0.36, 0.2, 0.9]))
    op = ev.operating_point(ev.f1_by_threshold(c), 0.35).first()
    assert op.threshold == 0.34
    assert not math.isnan(op.precision)


def test_auc_matches_mllib_exact_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    import random
    rnd = random.Random(4)
    labels_ = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * y, 0.2))), 2) for y in labels_]
    df = _scores(spark, labels_, scores)
    ours = ev.roc_auc(ev.score_counts(df)).first().auc
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC",
                                          numBins=0).evaluate(df.withColumn("label", F.col("label").cast("double")))
    assert ours == pytest.approx(mllib, abs=1e-12)


def test_prune_columns(spark):
    df = spark.createDataFrame([("a", 1, 2, 0.1, 0.1, None, 1)],
                               "image_index string, width int, height int, spacing_x double, spacing_y double, "
                               "unnamed_11 string, target int")
    assert st.prune_columns(df, ["target"]).columns == ["image_index"]


def test_ordered_position_is_global(spark):
    import random
    words = [f"w{random.Random(3).random():.6f}{i}" for i in range(500)]
    df = spark.createDataFrame([(w,) for w in words], "label string").repartition(7)
    got = {r.label: r.position for r in profiling.ordered_position(df, "label", partitions=5).collect()}
    assert got == {w: i + 1 for i, w in enumerate(sorted(words))}


def test_long_runs_across_epoch_buckets(spark):
    import random
    rnd = random.Random(9)
    ts = datetime.datetime(2026, 1, 1)
    rows, runs = [], {}
    for run in (1, 2):
        losses = {}
        for e in range(1, 301):
            if rnd.random() < 0.05:
                continue
            v = None if rnd.random() < 0.05 else round(1.0 - e / 400 + rnd.random() * 0.3, 3)
            losses[e] = v
            rows.append((run, e, 0.5, v, 0.5, 0.5, ts))
        runs[run] = losses
    log = spark.createDataFrame(rows, "run_id long, epoch int, loss double, val_loss double, "
                                      "binary_accuracy double, val_binary_accuracy double, logged_at timestamp_ntz")
    marked = hi.mark_improvements(hi.resolve_epochs(log))
    got = {(r.run_id, r.epoch): (r.best_before, r.improved) for r in marked.collect()}
    stops = {r.run_id: (r.best_epoch, r.stop_epoch) for r in hi.stopping(marked, 7).collect()}
    for run, losses in runs.items():
        best, last_imp, stop, best_epoch = None, 0, None, None
        for e in sorted(losses):
            v = losses[e]
            improved = v is not None and (best is None or v < best)
            assert got[(run, e)] == (best, improved)
            if improved:
                last_imp, best_epoch = e, e
            if v is not None:
                best = v if best is None else min(best, v)
            if stop is None and e - last_imp == 7:
                stop = e
        assert stops[run] == (best_epoch, stop)
