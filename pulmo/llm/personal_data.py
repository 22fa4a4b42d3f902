"""Personal data in texts: known forms, and others judged by a classifier trained on the votes of weak labelers.

Everything here is a Spark expression; only counts of vote patterns reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulmo.llm.tables import write_once

# The known forms.  Possessive loops find the same matches as greedy ones here, without recursion on long runs.
# A mail address may only start where a run of its characters starts, or right after another address.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Forms that need a closer look: numbers of seven digits or more, and mail addresses spelt to hide them.
NUMBER = r"(?=[0-9+(])(?<![\p{L}\p{N}@._%+(-])(?:\+|\()?[0-9][\x20().0-9/-]{5,}[0-9](?![\p{L}\p{N}@])"
HIDDEN_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[({]at[\])}]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[({]dot[\])}]\x20?)[A-Za-z0-9-]++)++"
CANDIDATES = {"number": NUMBER, "mail": HIDDEN_MAIL}
KINDS = (*FORMS, *CANDIDATES)
# What a text must hold before it is worth looking for forms that start like any word.
SIGNS = {"email": "@", "mail": r"[\[({]at[\])}]"}

# Words of the texts' languages that stand before contact details and account numbers, and before or after quantities.
CONTACT = r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|mail|write|ssn|passport|account|card|anruf|telefon|handy|konto|ausweis|appelez|t[ée]l[ée]phone|portable|compte|llame|tel[ée]fono|m[óo]vil|cuenta)\b[^\p{L}]*+(?:\p{L}{1,3}[^\p{L}]++){0,3}+$"
QUANTITY_BEFORE = r"(?i)(?:[$€£#=\"'/]|\b(?:no|nr|page|pages|version|isbn|in|on|since|from|am|im|seit|depuis|en|desde))[\x20.]*$"
QUANTITY_AFTER = r"(?i)^\x20?(?:[%€$£°]|(?:km|kg|m|cm|mm|usd|eur|euros?|dollars?|people|years?|jahre|ans|a[ñn]os|million|milliarden?)\b)"
# Country codes as they are dialled.
DIALLED = r"^(?:\+|00)(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
GROUPS = r"^\(?[0-9]{3,5}\)?[\x20./-]?[0-9]{3,4}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
COUNTED = r"^(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|^[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}|^[0-9]{1,3}(?:[.\x20][0-9]{3})+$|^(?:19|20)[0-9]{2}\x20?[-/]\x20?(?:19|20)[0-9]{2}$"

# Running sums are formed in stretches, so the work for a text with very many matches stays small.
STRETCH = 256


def running_sums(values: Column) -> Column:
    """The sums of an array's first 1, 2, ... values."""
    def sums(some: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))

        def add(done: Column, value: Column) -> Column:
            total = done.total + value
            return F.struct(total.alias("total"), F.concat(done.sums, F.array(total)).alias("sums"))
        return F.reduce(some, start, add, lambda done: done.sums)

    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / STRETCH).cast("int")),
                            lambda i: sums(F.slice(values, i * STRETCH + 1, STRETCH)))
    before = F.concat(F.array(F.lit(0)), sums(F.transform(stretches, lambda s: F.element_at(s, -1))))
    return F.when(F.size(values) <= STRETCH, sums(values)).otherwise(
        F.flatten(F.transform(stretches, lambda s, i: F.transform(s, lambda v: v + F.get(before, i)))))


def matches(text: Column, kind: str) -> Column:
    """All matches of a form, leftmost first, as ``start``, ``end`` (code points, end exclusive),
    ``value``, and the text near by, ``before`` and ``after``."""
    pattern = FORMS.get(kind) or CANDIDATES[kind]

    def spans(cut: Column) -> Column:
        n = F.size(cut.values)
        lengths = F.zip_with(F.slice(cut.gaps, 1, n), cut.values, lambda gap, value: F.length(gap) + F.length(value))
        parts = F.arrays_zip(running_sums(lengths).alias("end"), cut.values.alias("value"),
                             F.slice(cut.gaps, 1, n).alias("gap"), F.slice(cut.gaps, 2, n).alias("next"))
        return F.transform(parts, lambda m: F.struct(
            (m.end - F.length(m.value)).alias("start"), m.end.alias("end"), m.value.alias("value"),
            F.right(m.gap, F.lit(30)).alias("before"), F.left(m.next, F.lit(15)).alias("after")))

    # An array of one holds what is used several times, so the text is scanned once for each.
    cut = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                           F.split(text, pattern, -1).alias("gaps")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    held = text.rlike(SIGNS[kind]) & text.rlike(pattern) if kind in SIGNS else text.rlike(pattern)
    return F.when(held, F.get(F.transform(cut, spans), F.lit(0))).otherwise(none)


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of one of the known forms counts."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return _digits(value).between(13, 19) & F.call_function("luhn_check", F.translate(value, " -", ""))
    return _digits(value).between(9, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """The spans of one known form; matches that fail its rule are dropped, not tried again."""
    return F.filter(matches(text, kind), lambda m: valid(kind, m.value))


def _free(value: Column) -> Column:
    """Whether a candidate holds no span of a known form."""
    return sum((F.size(known_spans(value, kind)) for kind in FORMS), F.lit(0)) == 0


def votes(c: Column) -> list[Column]:
    """What each weak labeler says of a candidate: 1 personal, -1 not, 0 nothing."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    right_form = valid("ip", c.value) | valid("card", c.value) | c.value.rlike(HIDDEN_MAIL)
    return [
        vote(right_form, F.lit(False)),
        vote(c.value.rlike(GROUPS), c.value.rlike(COUNTED)),
        vote(c.value.rlike(DIALLED), F.lit(False)),
        vote(c.before.rlike(CONTACT), c.before.rlike(QUANTITY_BEFORE)),
        vote(F.lit(False), c.after.rlike(QUANTITY_AFTER)),
    ]


def features(c: Column) -> list[Column]:
    """What the classifier sees of a candidate, as zeros and ones: its shape and its surroundings."""
    digits = _digits(c.value)
    tests = [digits < 9, digits.between(9, 12), digits > 12, c.value.rlike(r"^\+"), c.value.rlike(r"[()]"), c.value.rlike("/"),
             c.value.rlike(r"[0-9]\.[0-9]"), c.value.rlike("-"), c.value.rlike(r"\x20"), c.value.rlike("[a-z]"),
             c.value.rlike(GROUPS), c.value.rlike(COUNTED), c.value.rlike(DIALLED), c.before.rlike(CONTACT),
             c.before.rlike(QUANTITY_BEFORE) & ~c.before.rlike(CONTACT), c.after.rlike(QUANTITY_AFTER)]
    return [test.cast("int") for test in tests]


def log_odds(weights: list[float], pattern) -> float:
    """How much likelier than not a candidate with these votes is personal, as a logarithm; 0 without votes."""
    return sum(weight * vote for weight, vote in zip(weights, pattern))


def fit_labelers(patterns: dict[tuple[int, ...], int], rounds: int = 50, prior: float = 10.0) -> list[float]:
    """The weight of each labeler's vote, from how often it is right, by expectation maximisation.

    ``patterns`` counts the candidates for each combination of votes.  Before any
    count a labeler is taken to be right four times in five; that belief weighs as
    much as ``prior`` votes.  No labeler counts as worse than chance.
    """
    width = len(next(iter(patterns), ()))
    weights = [math.log(4)] * width
    for _ in range(rounds):
        right, given = [0.8 * prior] * width, [prior] * width
        for pattern, n in patterns.items():
            personal = 1 / (1 + math.exp(-log_odds(weights, pattern)))
            for i, vote in enumerate(pattern):
                if vote:
                    given[i] += n
                    right[i] += n * (personal if vote > 0 else 1 - personal)
        shares = [max(r / g, 0.5) for r, g in zip(right, given)]
        weights = [math.log(share / (1 - share)) for share in shares]
    return weights


@dataclass
class SpanClassifier:
    """Weights of a candidate's features, and the score from which it counts as personal."""

    weights: list[float]
    bias: float
    least: float

    def personal(self, c: Column) -> Column:
        return sum((w * f for w, f in zip(self.weights, features(c))), F.lit(self.bias)) >= self.least


def fit_personal_data(docs: DataFrame, text: str = "text", least: float = 0.8) -> SpanClassifier | None:
    """Trains the span classifier on the candidates of all texts; None when there are none.

    Candidates with equal votes and features are counted together, so the
    training table stays small however many texts there are.  A candidate counts
    as personal from the chance ``least`` on.
    """
    found = docs.select(F.explode(F.concat(*[matches(F.col(text), kind) for kind in CANDIDATES])).alias("c"))
    cells = write_once(found.select(F.array(*votes(F.col("c"))).alias("votes"), F.array(*features(F.col("c"))).alias("features"))
                       .groupBy("votes", "features").count())
    patterns = {tuple(r["votes"]): r["n"] for r in cells.groupBy("votes").agg(F.sum("count").alias("n")).collect()}
    if not patterns:
        return None
    said = [F.get("votes", F.lit(i)) * weight for i, weight in enumerate(fit_labelers(patterns))]
    personal = 1 / (1 + F.exp(-sum(said, F.lit(0.0))))
    labelled = cells.select(array_to_vector(F.col("features").cast("array<double>")).alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("count") * personal).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - personal)).alias("weight")))).alias("half")).select("features", "half.*")
    fitted = LogisticRegression(regParam=0.001, standardization=False, weightCol="weight").fit(labelled)
    return SpanClassifier([float(w) for w in fitted.coefficients], float(fitted.intercept), math.log(least / (1 - least)))


def personal_spans(text: Column, model: SpanClassifier | None) -> Column:
    """All personal data of a text as an array of (``kind``, ``start``, ``end``), ordered by KINDS, then by start.

    The known forms are always listed.  The model adds ``number`` and ``mail``:
    numbers that reach a person or an account, and mail addresses spelt to hide
    them, where no known form lies.  Null and empty texts have none.
    """
    whole = F.coalesce(text, F.lit(""))

    def span(kind: Column, m: Column) -> Column:
        return F.struct(kind.alias("kind"), m.start.alias("start"), m.end.alias("end"))

    spans = [F.transform(known_spans(whole, kind), lambda m: span(F.lit(kind), m)) for kind in FORMS]
    if model is not None:
        for kind in CANDIDATES:
            more = F.filter(matches(whole, kind), lambda c: model.personal(c) & _free(c.value))
            spans.append(F.transform(more, lambda c: span(F.lit(kind), c)))
    return F.concat(*spans)
