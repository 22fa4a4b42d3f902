"""The cohort pixel pipeline against a brute-force computation: DuckDB for cohort
membership, a plain Python loop over every file for decoding and counting."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulmo.operators.cohorts import CANDIDATE_COHORTS, COHORTS
from pulmo.plans import pixels
from pulmo.plans.cohorts import SQL_MEMBERS
from pulmo.plans.common import SQL_STUDIES
from pulmo.sources import png
from tests.sql_check import duck


@pytest.fixture(scope="module")
def expected(sf_small):
    _, members = duck(SQL_MEMBERS + "SELECT cohort, image_index FROM members", sf_small)
    _, study_keys = duck(SQL_STUDIES + "SELECT image_index FROM studies", sf_small)
    files = pq.read_table(os.path.join(sf_small, "png_files.parquet"), columns=["path", "content"]).to_pylist()
    chosen = {}
    for f in files:
        if f["path"].endswith(".png"):
            base = f["path"].rsplit("/", 1)[1]
            if base not in chosen or f["path"] < chosen[base]["path"]:
                chosen[base] = f
    counts = {}
    for base, f in chosen.items():
        try:
            counts[base] = np.bincount(png.decode_png(f["content"]).ravel(), minlength=256)
        except png.PngError:
            counts[base] = None
    band = slice(21, 250)
    hist, summary = {}, {}
    for c in COHORTS:
        ids = [i for (k, i) in members if k == c]
        with_img = [i for i in ids if counts.get(i) is not None]
        h = sum((counts[i][band] for i in with_img), np.zeros(229, dtype=np.int64))
        hist[c] = h
        mode = int(np.argmax(h)) + 21 if h.sum() else None
        summary[c] = (len(ids), sum(1 for i in ids if i not in chosen),
                      sum(1 for i in ids if i in chosen and counts[i] is None), len(with_img), int(h.sum()), mode)
    cand = [(c, summary[c][5]) for c in CANDIDATE_COHORTS if summary[c][5] is not None]
    classified = {}
    for (i,) in study_keys:
        cnt = counts.get(i)
        if cnt is None or cnt[band].max() == 0:
            continue
        m = int(np.argmax(cnt[band])) + 21
        dists = [abs(m - cm) for _, cm in cand]
        best = min(dists)
        classified[i] = (m, cand[dists.index(best)][0], best)
    return summary, classified, cand, members


def test_cohort_study(spark, sf_small, expected):
    summary = expected[0]
    got = {r.cohort: (r.members, r.missing_files, r.unreadable, r.images, r.pixels, r.mode)
           for r in pixels.cohort_intensity_study(spark, sf_small).collect()}
    assert got == summary


def test_nearest_mode_and_hit_rate(spark, sf_small, expected):
    _, classified, cand, members = expected
    got = {r.image_index: (r.image_mode, r.predicted, r.distance)
           for r in pixels.nearest_mode_classify(spark, sf_small).collect()}
    assert got == classified
    modes = dict(cand)
    want = {}
    for c, cm in cand:
        ids = sorted(i for (k, i) in members if k == c and i in classified)[:10]
        hits = sum(1 for i in ids if abs(classified[i][0] - cm) == classified[i][2])
        want[c] = (len(ids), hits)
    rates = {r.cohort: (r.images, r.hits) for r in pixels.mode_rule_hit_rate(spark, sf_small).collect()}
    assert rates == {c: v for c, v in want.items() if v[0] > 0}
    confusion = {}
    for (k, i) in members:
        if k in modes and i in classified:
            confusion[(k, classified[i][1])] = confusion.get((k, classified[i][1]), 0) + 1
    got_conf = {(r.true_cohort, r.predicted): r.n for r in pixels.mode_rule_evaluation(spark, sf_small).collect()}
    assert got_conf == confusion
