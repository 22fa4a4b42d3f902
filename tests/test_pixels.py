"""PNG decoding and pixel statistics checked against numpy on images the test builds."""

import datetime
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pulmo.operators import pixels as px
from pulmo.sources import png
from pulmo.sources.tables import FILES


def _png_with_filters(img, kinds):
    """A PNG whose rows use the given filter types (encoded here by definition)."""
    h, w = img.shape
    raw = bytearray()
    prior = np.zeros(w, dtype=np.int32)
    for y in range(h):
        row = img[y].astype(np.int32)
        k = kinds[y % len(kinds)]
        out = np.zeros(w, dtype=np.int32)
        for x in range(w):
            a = row[x - 1] if x else 0
            b = prior[x]
            c = prior[x - 1] if x else 0
            if k == 0:
                pred = 0
            elif k == 1:
                pred = a
            elif k == 2:
                pred = b
            elif k == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            out[x] = (row[x] - pred) % 256
        raw += bytes([k]) + bytes(out.astype(np.uint8))
        prior = row

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)
    return (png.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


def test_decode_every_filter_type():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(9, 7), dtype=np.uint8)
    data = _png_with_filters(img, [0, 1, 2, 3, 4])
    assert np.array_equal(png.decode_png(data), img)
    assert np.array_equal(png.decode_png(png.encode_png(img)), img)


@pytest.mark.parametrize("blob,reason", [
    (b"", "empty"),
    (b"hello world, not an image", "not_png"),
])
def test_bad_files_give_reasons(blob, reason):
    with pytest.raises(png.PngError) as e:
        png.decode_png(blob)
    assert e.value.reason == reason


def test_truncated_and_colour_files_rejected():
    img = np.arange(64, dtype=np.uint8).reshape(8, 8)
    good = png.encode_png(img)
    with pytest.raises(png.PngError) as e:
        png.decode_png(good[: len(good) - 20])
    assert e.value.reason == "truncated"
    rgb = bytearray(good)
    rgb[8 + 8 + 9] = 2  # colour type byte of IHDR
    with pytest.raises(png.PngError):
        png.decode_png(bytes(rgb))


def _files_df(spark, items):
    ts = datetime.datetime(2026, 1, 1)
    rows = [(p, ts, len(b), b) for p, b in items]
    return spark.createDataFrame(rows, FILES)


def test_counts_and_stats_match_numpy(spark):
    rng = np.random.default_rng(7)
    imgs = {
        "/data/images_001/images/a.png": rng.integers(0, 256, size=(5, 6), dtype=np.uint8),
        "/data/images_001/images/const.png": np.full((4, 4), 90, dtype=np.uint8),
        "/data/images_002/images/edges.png": np.array([[20, 21, 249, 250]], dtype=np.uint8),
        "/data/images_002/images/ties.png": np.array([[50, 50, 30, 30]], dtype=np.uint8),
        "/data/images_002/images/dark.png": np.array([[0, 5, 255, 20]], dtype=np.uint8),
    }
    # Made-up broken inputs for the test: a cut file and a stray non-image file.
    items = [(p, png.encode_png(i)) for p, i in imgs.items()]
    items += [("/data/images_003/images/cut.png", png.encode_png(imgs["/data/images_001/images/a.png"])[:30]),
              ("/data/images_003/Thumbs.db", b"\x00\x01")]
    files = _files_df(spark, items)
    counts = png.images(png.png_intensity_counts(files))
    stats = {r["path"]: r for r in px.image_stats(counts).collect()}
    masks = {r["path"]: r for r in px.mask_counts(counts).collect()}
    modes = {r["path"]: r for r in px.image_mode(counts).collect()}
    assert set(stats) == set(imgs)
    for p, img in imgs.items():
        v = img.astype(np.int64).ravel()
        assert stats[p]["pixels"] == v.size
        assert stats[p]["mean"] == pytest.approx(v.mean())
        assert stats[p]["std"] == pytest.approx(v.std(), abs=1e-9)
        inband = v[(v > 20) & (v < 250)]
        assert masks[p]["kept"] == inband.size
        assert masks[p]["dark"] == int((v <= 20).sum())
        assert masks[p]["bright"] == int((v >= 250).sum())
        if inband.size:
            vals, cnt = np.unique(inband, return_counts=True)
            assert modes[p]["mode"] == vals[np.argmax(cnt)]
        else:
            assert modes[p]["mode"] is None
    assert modes["/data/images_002/images/ties.png"]["mode"] == 30
    assert stats["/data/images_001/images/const.png"]["std"] == 0.0
    bad = {r["path"]: r["reason"] for r in png.quarantine(png.png_intensity_counts(files)).collect()}
    assert bad == {"/data/images_003/images/cut.png": "truncated"}


def test_large_images_leave_the_decoder_in_small_batches():
    """Five images of 4 MB each: a batch is closed once it holds 8 MB."""
    image = np.zeros((1024, 1024), np.uint8)
    files = pa.RecordBatch.from_pydict({"path": [f"{i}.png" for i in range(5)], "content": [png.encode_png(image)] * 5})
    made = list(png._decode_batches([files], False))
    assert [b.num_rows for b in made] == [2, 2, 1]
    assert [p for b in made for p in b.column("path").to_pylist()] == files.column("path").to_pylist()
    assert all(len(v) == image.size for b in made for v in b.column("pixels"))
