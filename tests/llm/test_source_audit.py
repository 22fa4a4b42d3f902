"""The source audit against a plain recount; all texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulmo.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "text string, lang string, source string, value string, rank int"


def _recount(docs, least, most):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in docs:
        found = TERM.findall((text or "").translate(LOWER))
        held[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

    def ranked(values, most=None):
        order = sorted(((-v, item.encode(), item) for item, v in values))
        return [(item, -v, rank) for rank, (v, _, item) in enumerate(order[:most], 1)]

    rows, far = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = shares(counts[lang, source], kept)
        others = [(s, sum(map(far, own, shares(counts[lang, s], kept)))) for g, s in counts if g == lang and s != source]
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()), kept)
        above = [(t, far(p, q)) for t, p, q in zip(kept, own, whole) if counts[lang, source][t] and p > q]
        rows |= {(lang, source, "pair", *row) for row in ranked(others)}
        rows |= {(lang, source, "term", *row) for row in ranked(above, most)}
    return rows


def _docs():
    draw = np.random.default_rng(5)
    words = ["Oak", "ash", "ELM", "é", "École", "ash-tree", "a1b", " ", "naïve", "z", "\U0001f333"]
    rows = []
    for i in range(300):
        weights = np.roll(np.arange(1, len(words) + 1), i % 4) ** 2
        text = " ".join(draw.choice(words, draw.integers(0, 60), p=weights / weights.sum()))
        rows.append((text, "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 7}", "x", 1))
    return rows + rows[:20] + [(None, None, None, None, None), ("", "", "s1", None, None), ("12 34", "xx", "digits", None, None),
                               ("rare", "xx", "other", None, None), ("oak " * 3_000_000, "en", "long", None, None)]


@pytest.mark.parametrize("held", [7, 500_000])
def test_divergences_equal_a_plain_recount(spark, held):
    docs = _docs()
    found = source_audit.source_divergences(spark.createDataFrame(docs, DOCS).repartition(5), least=10, most=3, held=held)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _recount(docs, 10, 3)
    # A language whose terms are all rare still compares its sources.
    assert ("xx", "digits", "pair", "other", 0, 1) in rows


def test_no_documents_give_no_divergences(spark):
    assert source_audit.source_divergences(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = np.array([3 * 10**14 + 7, 0]), np.array([9 * 10**15 - 3, 10**15])
    exact = [1 + 10**9 * (int(c) + 2) // (int(t) + 2 * 5) for c, t in zip(count, total)]
    assert source_audit.shares(count, total, 5).tolist() == exact
