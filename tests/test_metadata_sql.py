"""Metadata queries against their reference SQL, on regular and odd tables."""

import pytest

from pulmo.plans import cleaning, cohorts, metadata
from tests.sql_check import assert_same

PAIRS = {
    "adult_target_label_combinations": (metadata.adult_target_label_combinations,
                                        metadata.ADULT_TARGET_LABEL_COMBINATIONS_SQL),
    "scan_metadata": (metadata.scan_metadata, metadata.SCAN_METADATA_SQL),
    "parse_age": (metadata.parse_age, metadata.PARSE_AGE_SQL),
    "null_outlier_ages": (metadata.null_outlier_ages, metadata.NULL_OUTLIER_AGES_SQL),
    "filter_age_range": (metadata.filter_age_range, metadata.FILTER_AGE_RANGE_SQL),
    "metadata_profile_report": (metadata.metadata_profile_report, metadata.METADATA_PROFILE_REPORT_SQL),
    "study_duplicates": (metadata.study_duplicates, metadata.STUDY_DUPLICATES_SQL),
    "export_consistency": (metadata.export_consistency, metadata.EXPORT_CONSISTENCY_SQL),
    "age_range": (metadata.age_range, metadata.AGE_RANGE_SQL),
    "label_vocabulary": (metadata.label_vocabulary, metadata.LABEL_VOCABULARY_SQL),
    "label_totals": (metadata.label_totals, metadata.LABEL_TOTALS_SQL),
    "multi_hot_labels": (metadata.multi_hot_labels, metadata.MULTI_HOT_LABELS_SQL),
    "class_label": (metadata.class_label, metadata.CLASS_LABEL_SQL),
    "label_cooccurrence": (metadata.label_cooccurrence, metadata.LABEL_COOCCURRENCE_SQL),
    "label_prevalence_by_view": (metadata.label_prevalence_by_view, metadata.LABEL_PREVALENCE_BY_VIEW_SQL),
    "demographic_counts": (metadata.demographic_counts, metadata.DEMOGRAPHIC_COUNTS_SQL),
    "age_histogram": (metadata.age_histogram, metadata.AGE_HISTOGRAM_SQL),
    "age_histogram_by_class": (metadata.age_histogram_by_class, metadata.AGE_HISTOGRAM_BY_CLASS_SQL),
    "findings_per_patient": (metadata.findings_per_patient, metadata.FINDINGS_PER_PATIENT_SQL),
    "label_count_distribution": (metadata.label_count_distribution, metadata.LABEL_COUNT_DISTRIBUTION_SQL),
    "finding_progression": (metadata.finding_progression, metadata.FINDING_PROGRESSION_SQL),
    "clean_study_metadata": (cleaning.clean_study_metadata, cleaning.CLEAN_STUDY_METADATA_SQL),
    "clean_sample_metadata": (cleaning.clean_sample_metadata, cleaning.CLEAN_SAMPLE_METADATA_SQL),
    "select_cohorts": (cohorts.select_cohorts, cohorts.SELECT_COHORTS_SQL),
    "first_rows_per_cohort": (cohorts.first_rows_per_cohort, cohorts.FIRST_ROWS_PER_COHORT_SQL),
    "cohort_demographics": (cohorts.cohort_demographics, cohorts.COHORT_DEMOGRAPHICS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = PAIRS[name]
    assert_same(fn(spark, data_dir), sql, data_dir)
