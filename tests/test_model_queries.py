"""The model jobs from end to end: train once, then score and screen with the saved model."""

import numpy as np
import pytest
from pulmo.plans import files, models
from pulmo.sources import png


@pytest.fixture(scope="module")
def trained(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("train") / "job")
    return out, models.train_pneumonia_classifier(spark, sf_small, out_dir=out).collect()


def test_validation_scores_rank_positives_first(trained):
    positive = [r.score for r in trained[1] if r.label == 1]
    negative = [r.score for r in trained[1] if r.label == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in positive for n in negative])
    assert positive and negative and auc > 0.5


def test_saved_model_repeats_the_validation_scores(spark, sf_small, trained):
    out, validation = trained
    scores = {r.path: r.score for r in models.score_images(spark, sf_small, f"{out}/model").collect()}
    assert len(scores) == png.images(png.decode_png_files(files.png_files(spark, sf_small))).count()
    paths = {r.image_index: r.path for r in spark.read.parquet(f"{out}/sets").where("split = 'val'").collect()}
    assert all(scores[paths[r.image_index]] == pytest.approx(r.score, abs=1e-9) for r in validation)


def test_reloaded_model_gives_equal_scores(spark, sf_small, trained):
    rows = models.export_and_reload_model(spark, sf_small, f"{trained[0]}/model").collect()
    assert rows and all(r.score_before == r.score_after for r in rows)


def test_intensity_head_has_a_weight_for_each_term(spark, sf_small):
    weights = {r.term: r.weight for r in models.fit_intensity_head(spark, sf_small).collect()}
    assert set(weights) == {"intercept", "mean", "std", "kept_share"} and all(np.isfinite(list(weights.values())))
