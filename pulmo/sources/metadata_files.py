"""Metadata deliveries: CSV files of either export dialect, held as rows of a file table."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.sources.metadata import CANONICAL, FULL_CSV_HEADERS, SAMPLE_CSV_HEADERS

DIALECTS = {tuple(FULL_CSV_HEADERS): "full", tuple(SAMPLE_CSV_HEADERS): "sample"}
# Columns that must hold a number of this type where they hold anything.
NUMBERS = {"follow_up": "int", "patient_id": "bigint", "width": "int", "height": "int",
           "spacing_x": "double", "spacing_y": "double"}
# How numbers are written; a cast alone also takes texts such as '0.168f' and 'NaN'.
WHOLE, DECIMAL = r"^\s*[+-]?[0-9]+\s*$", r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
RECORDS_PER_BATCH = 10_000
_PARSED = T.StructType([T.StructField(c, T.StringType()) for c in ("path", "dialect", "error", *CANONICAL)])


def _records(path: str, content: bytes | None) -> Iterator[dict]:
    """The records of one file, or one row that says why there are none."""
    try:
        source = io.StringIO((content or b"").decode("utf-8"), newline="")
        # An empty field reads as None, a quoted empty one as empty text.
        lines = csv.reader(source, quoting=csv.QUOTE_NOTNULL, strict=True)
        header = next(lines, None)
    except UnicodeDecodeError:
        yield {"path": path, "error": "not_utf8"}
        return
    except csv.Error:
        yield {"path": path, "error": "bad_quotes"}
        return
    dialect = DIALECTS.get(tuple(name or "" for name in header or ()))
    if dialect is None:
        yield {"path": path, "error": "other_header" if header else "empty_file"}
        return
    while True:
        start = source.tell()
        try:
            fields = next(lines, None)
        except csv.Error:
            yield {"path": path, "dialect": dialect, "error": "bad_quotes"}
            # A quote left open takes in the records after it, so reading goes on at the next line.
            source.seek(start)
            source.readline()
            continue
        if fields is None:
            return
        if len(fields) == len(header):
            yield {"path": path, "dialect": dialect, **dict(zip(CANONICAL, fields))}
        else:
            yield {"path": path, "dialect": dialect, "error": "field_count"}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.name, pa.string()) for f in _PARSED])
    # Fields of any length are read whole.
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        rows = []
        for path, content in zip(batch.column("path"), batch.column("content")):
            for record in _records(path.as_py(), content.as_py()):
                rows.append(record)
                if len(rows) == RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _number(column: str, kind: str) -> Column:
    """The column's text as a number of ``kind``; null where it is none."""
    return F.when(F.col(column).rlike(DECIMAL if kind == "double" else WHOLE), F.col(column).try_cast(kind))


def parse_metadata_files(files: DataFrame) -> DataFrame:
    """Every record of every file with its path, dialect and, if it is rejected, the reason as ``error``.

    Texts stay as written.  A record is rejected when its number of fields
    differs from the header's (``field_count``), a column holds something that
    is no number of its type (``not_a_number``), or text follows a closing
    quote or a quote stays open (``bad_quotes``); the records after it are read.
    Files that are empty, have another header or are not UTF-8 give one
    rejected row.
    """
    raw = files.select("path", "content").mapInArrow(_parse, _PARSED)
    typed = {c: _number(c, kind) for c, kind in NUMBERS.items()}
    wrong = [F.col(c).isNotNull() & number.isNull() for c, number in typed.items()]
    age = (F.col("dialect") == "full") & F.col("patient_age").isNotNull() & _number("patient_age", "int").isNull()
    bad = age
    for one in wrong:
        bad = bad | one
    error = F.when(F.col("error").isNotNull(), F.col("error")).when(bad, "not_a_number")
    return raw.select("path", "dialect", error.alias("error"), *[typed.get(c, F.col(c)).alias(c) for c in CANONICAL])


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("error is null").drop("error")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Rejected files and records by path and reason."""
    return parsed.where("error is not null").groupBy("path", F.col("error").alias("reason")).agg(
        F.count("*").alias("records"))
