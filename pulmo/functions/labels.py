"""Column expressions over the pipe-delimited finding labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The finding the classifier is trained to detect.
TARGET = "Pneumonia"
# The label a study carries when nothing was found.
NO_FINDING = "No Finding"
# The fourteen findings of the collection, in code-point order.
FINDINGS = [
    "Atelectasis", "Cardiomegaly", "Consolidation", "Edema", "Effusion", "Emphysema",
    "Fibrosis", "Hernia", "Infiltration", "Mass", "Nodule", "Pleural_Thickening",
    "Pneumonia", "Pneumothorax",
]
# The fixed vocabulary: every finding plus the no-finding label.
VOCABULARY = FINDINGS + [NO_FINDING]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def label_tokens(col="finding_labels") -> Column:
    """Tokens of a label text: split on '|', trimmed of white space, empty tokens dropped.

    Order and repeats are kept; null text gives a null array.  White space around
    every pipe and at both ends are removed before splitting, which trims each
    token without a per-element lambda, so the expression is code-generated.
    """
    tight = F.regexp_replace(F.regexp_replace(_c(col), r"\s*\|\s*", "|"), r"\A\s+|\s+\z", "")
    return F.array_remove(F.split(tight, r"\|", -1), "")


def label_set(col="finding_labels") -> Column:
    """Distinct tokens sorted by code point; case is kept."""
    return F.sort_array(F.array_distinct(label_tokens(col)))


def has_label(label: str, col="finding_labels") -> Column:
    """1 when a whole token equals ``label`` exactly, 0 otherwise, null for null text."""
    return F.array_contains(label_tokens(col), F.lit(label)).cast("int")


def has_label_substring(label: str, col="finding_labels") -> Column:
    """Raw substring test on the label text, for compatibility with substring flags."""
    return F.when(_c(col).isNull(), F.lit(None)).otherwise(_c(col).contains(label).cast("int"))


def target_flag(col="finding_labels", target: str = TARGET) -> Column:
    """1 if the study carries the target finding, 0 if not, null for null text."""
    return has_label(target, col)
