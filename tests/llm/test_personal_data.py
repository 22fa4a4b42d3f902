"""Personal data against plain regular expressions; all names, numbers and addresses are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulmo.llm import personal_data, queries

DOCS = "doc_id long, text string, start int, kind string"
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _counts(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or (13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def _plain(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if _counts(kind, m[0])]


def _texts():
    draw = np.random.default_rng(4)
    parts = ["a.b@c.de_d@e.fr", "x@y", "@", "me@host.example.org.", "1.2.3.4.5.6.7.8", "300.1.1.1", "010.0.0.255", "4539 1488 0343 6467",
             "4539148803436467", "4539-1488-0343-6468", "+1 (555) 010-9999", "+49 30 123456", "+1", "\U0001f600", "é", "12", "-", " ", "\n", ".", "7"]
    texts = ["".join(draw.choice(parts, draw.integers(1, 12))) for _ in range(300)]
    return texts + [None, "", "7" * 50_000, "a" * 50_000, "1 " * 20_000, "a@b.co " * 1_000 + "+1 555 010 9999 " * 600]


def test_known_forms_equal_plain_patterns(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS).repartition(4)
    for row in docs.select("doc_id", personal_data.personal_spans(F.col("text"), None).alias("found")).collect():
        assert [tuple(s) for s in row["found"]] == _plain(texts[row["doc_id"]])


def _letters(draw, personal):
    """Sentences with numbers that reach someone, or with dates, amounts and counts."""
    n = lambda low, high: int(draw.integers(low, high))
    if personal:
        return str(draw.choice([
            f"Please call me on ({n(200, 999)}) {n(200, 999)}-{n(1000, 9999)} tonight", f"my phone: {n(200, 999)}-{n(200, 999)}-{n(1000, 9999)}, any time",
            f"Telefon 0049 30 {n(100, 999)} {n(1000, 9999)} im Büro", f"Write to jo{n(1, 99)} [at] mail [dot] example [dot] org soon"]))
    return str(draw.choice([
        f"It opened on {n(1900, 2030)}-{n(10, 12)}-{n(10, 28)} in spring", f"The town spent $ {n(100, 999)}.{n(100, 999)}.{n(100, 999)} on it",
        f"About {n(1, 99)} {n(100, 999)} {n(100, 999)} people live there", f"From {n(1800, 1900)} - {n(1901, 2000)} it stood empty"]))


def test_trained_classifier_adds_other_forms(spark):
    draw = np.random.default_rng(8)
    rows = [(i, _letters(draw, i % 2 == 0), 0, "x") for i in range(2_000)]
    docs = spark.createDataFrame(rows, DOCS)
    model = personal_data.fit_personal_data(docs.where("doc_id < 1000"))
    found = docs.where("doc_id >= 1000").select("doc_id", F.size(personal_data.personal_spans(F.col("text"), model)).alias("n")).collect()
    assert np.mean([r["n"] == 1 for r in found if r["doc_id"] % 2 == 0]) > 0.9
    assert np.mean([r["n"] > 0 for r in found if r["doc_id"] % 2 == 1]) < 0.02


def test_labelers_that_agree_are_trusted():
    weights = personal_data.fit_labelers({(1, 1, 1): 400, (-1, -1, 1): 300, (-1, -1, -1): 300, (0, 0, 0): 10})
    assert weights[0] > weights[2] > 0
    assert personal_data.log_odds(weights, (-1, -1, 1)) < 0 < personal_data.log_odds(weights, (1, 1, 0))


def test_query_counts_and_digests(spark, tmp_path):
    texts = _texts()[:60] + [None, "call 555-010-9999"]
    spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.find_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = _plain(texts[row["doc_id"]])
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest() and row["spans"].startswith(joined)
        assert [row[f"n_{k}"] for k in FORMS] == [sum(s[0] == k for s in spans) for k in FORMS]


@pytest.mark.parametrize("texts", [[], [None, ""], ["no digits here"]])
def test_texts_without_candidates_have_no_model(spark, texts):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    assert personal_data.fit_personal_data(docs) is None
    assert docs.select(F.size(personal_data.personal_spans(F.col("text"), None)).alias("n")).where("n > 0").count() == 0
