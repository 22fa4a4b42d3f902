"""Approximate queries stay within their stated error bounds, checked against exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from pulmo.functions import labels
from pulmo.plans import metadata, pixels
from pulmo.plans.common import studies, study_entries


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_age_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    s = studies(spark, d).where(F.col("patient_age") <= 100).select("patient_gender", "patient_age").collect()
    groups = {"all": sorted(r.patient_age for r in s)}
    for r in s:
        if r.patient_gender is not None:
            groups.setdefault(r.patient_gender, []).append(r.patient_age)
    groups = {k: sorted(v) for k, v in groups.items()}
    out = metadata.approx_age_quantiles(spark, d).collect()
    assert {(r.patient_gender, r.q) for r in out} == {(g, q) for g in groups for q in (0.1, 0.25, 0.5, 0.75, 0.9)}
    for r in out:
        vals = groups[r.patient_gender]
        n = len(vals)
        assert r.n == n and r.age in vals
        lo, hi = bisect.bisect_left(vals, r.age) + 1, bisect.bisect_right(vals, r.age)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_distinct_patients_within_bound(spark, request, which):
    d = request.getfixturevalue(which)
    e = study_entries(spark, d).select("patient_id", F.explode(F.array_distinct(labels.label_tokens())).alias("label"))
    exact = {r.label: (r.p, r.n) for r in e.groupBy("label").agg(
        F.count_distinct("patient_id").alias("p"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.label: (r.patients, r.studies_rows) for r in metadata.approx_distinct_patients(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (p, n) in exact.items():
        assert got[k][1] == n
        if p < 100:
            assert got[k][0] == p
        else:
            assert abs(got[k][0] - p) <= 0.05 * p


def test_cohort_quartiles_are_exact_lower_quantiles(spark, sf_small):
    hist = pixels.cohort_intensity_histogram(spark, sf_small).collect()
    by = {}
    for r in hist:
        by.setdefault(r.cohort, []).append((r.intensity, r.n))
    for r in pixels.approx_cohort_intensity_quantiles(spark, sf_small).collect():
        rows = sorted(by[r.cohort])
        total = sum(n for _, n in rows)
        cum, want = 0, None
        for v, n in rows:
            cum += n
            if cum >= r.q * total:
                want = v
                break
        assert (r.intensity, r.n) == (want, total)
