"""Streaming jobs equal their batch jobs after files arrive in pieces and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pulmo.operators import history as hi
from pulmo.sources import png
from pulmo.sources.tables import load
from pulmo.streaming import epoch_monitor, png_ingest


def _split_into_arrivals(src: str, dst: str, pieces: int, reverse: bool = False):
    """Writes the table as ``pieces`` files (optionally in reverse row order) for the stream."""
    t = pq.read_table(src)
    if reverse:
        t = t.take(list(range(t.num_rows - 1, -1, -1)))
    step = -(-t.num_rows // pieces)
    names = []
    for i in range(pieces):
        part = t.slice(i * step, step)
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(part, name)
        names.append(name)
    return names


def _stage(names, landing, upto):
    for n in names[:upto]:
        target = os.path.join(landing, os.path.basename(n))
        if not os.path.exists(target):
            os.link(n, target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_png_stream_matches_batch(spark, odd_dir, scratch):
    pieces = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces)
    os.makedirs(landing)
    names = _split_into_arrivals(os.path.join(odd_dir, "png_files.parquet"), pieces, 4)
    out = os.path.join(scratch, "out")
    _stage(names, landing, 2)
    png_ingest.start_png_ingest(spark, landing, out).awaitTermination()
    _stage(names, landing, 4)
    png_ingest.start_png_ingest(spark, landing, out).awaitTermination()
    png_ingest.start_png_ingest(spark, landing, out).awaitTermination()
    got = png_ingest.ingested_images(spark, out)
    want = png.images(png.decode_png_files(load(spark, odd_dir, "png_files")))
    cols = ["path", "height", "width"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.count() == got.select("path").distinct().count()


def test_epoch_monitor_matches_batch_review(spark, odd_dir, scratch):
    pieces = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces)
    os.makedirs(landing)
    names = _split_into_arrivals(os.path.join(odd_dir, "epoch_log.parquet"), pieces, 5, reverse=True)
    out = os.path.join(scratch, "out")
    _stage(names, landing, 3)
    epoch_monitor.start_epoch_monitor(spark, landing, out).awaitTermination()
    _stage(names, landing, 5)
    epoch_monitor.start_epoch_monitor(spark, landing, out).awaitTermination()
    got = epoch_monitor.current_review(spark, out)
    want = hi.review(load(spark, odd_dir, "epoch_log"))
    assert _rows(got, epoch_monitor.REVIEW_COLUMNS) == _rows(want, epoch_monitor.REVIEW_COLUMNS)


def test_png_ingest_rerun_adds_nothing(spark, odd_dir, scratch):
    from pulmo.plans import files as file_plans
    f = load(spark, odd_dir, "png_files")
    out = os.path.join(scratch, "ingest")
    first = file_plans.run_ingest_png(f, out).count()
    again = file_plans.run_ingest_png(f, out).count()
    assert first == again == png.images(png.decode_png_files(f)).count()
    q = file_plans.png_quarantine(out, spark)
    assert q.count() == q.select("path").distinct().count() > 0
