"""Evaluation and history queries against their reference SQL."""

import pytest

from pulmo.plans import evaluation, history
from tests.sql_check import assert_same

PAIRS = {
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "pr_curve": (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    "average_precision": (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    "f1_by_threshold": (evaluation.f1_by_threshold, evaluation.F1_BY_THRESHOLD_SQL),
    "operating_point": (evaluation.operating_point, evaluation.OPERATING_POINT_SQL),
    "outcome_tags": (evaluation.outcome_tags, evaluation.OUTCOME_TAGS_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "threshold_decision": (evaluation.threshold_decision, evaluation.THRESHOLD_DECISION_SQL),
    "epoch_metrics": (evaluation.epoch_metrics, evaluation.EPOCH_METRICS_SQL),
    "score_distribution_by_class": (evaluation.score_distribution_by_class,
                                    evaluation.SCORE_DISTRIBUTION_BY_CLASS_SQL),
    "auc_by_epoch": (evaluation.auc_by_epoch, evaluation.AUC_BY_EPOCH_SQL),
    "evaluate_classifier_run": (evaluation.evaluate_classifier_run, evaluation.EVALUATE_CLASSIFIER_RUN_SQL),
    "evaluate_by_subgroup": (evaluation.evaluate_by_subgroup, evaluation.EVALUATE_BY_SUBGROUP_SQL),
    "choose_release_model": (evaluation.choose_release_model, evaluation.CHOOSE_RELEASE_MODEL_SQL),
    "select_checkpoint": (history.select_checkpoint, history.SELECT_CHECKPOINT_SQL),
    "early_stop_epoch": (history.early_stop_epoch, history.EARLY_STOP_EPOCH_SQL),
    "training_history_review": (history.training_history_review, history.TRAINING_HISTORY_REVIEW_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir), sql, data_dir)
