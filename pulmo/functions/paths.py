"""Column expressions over file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(col="path") -> Column:
    """Text after the last '/'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]*)$", 1)


def image_folder(col="path") -> Column:
    """The path segment that starts with 'images_', or null."""
    c = F.col(col) if isinstance(col, str) else col
    seg = F.regexp_extract(c, r"(?:^|/)(images_[^/]*)(?:/|$)", 1)
    return F.when(seg != "", seg)


def is_png_path(col="path") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.endswith(".png")
