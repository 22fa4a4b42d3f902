"""PNG image files to image tables.

Decoding runs in Python tasks over Arrow batches (``mapInArrow``); everything
after it is Spark expressions.  Only 8-bit greyscale, non-interlaced PNGs are
accepted, which is what the image folders hold; anything else is quarantined
with a reason instead of failing the job.

Two decoders share the parser: ``decode_png_files`` emits row-major pixels,
and ``png_intensity_counts`` reduces each image to 256 intensity counts where
it is decoded, so statistics over full-size images never ship pixel arrays.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulmo.functions.paths import base_name, is_png_path

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# An output Arrow batch is closed at this many images or bytes of decoded values, whichever comes first.
IMAGES_PER_BATCH = 64
BATCH_BYTES = 8 << 20


class PngError(ValueError):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _average_or_paeth(kinds: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Undoes row filters of any mix, one anti-diagonal of the image at a time.

    A pixel depends on its left, upper and upper-left neighbours only, which lie
    on the two diagonals before its own.  In the flat image a diagonal is every
    ``width - 1``-th pixel.
    """
    height, width = data.shape
    flat, out = data.reshape(-1), np.empty(height * width, np.uint8)
    others = [(k, kinds == k) for k in range(4) if (kinds == k).any()]
    # Diagonals by row, one place down: place 0 stands for the row above the image.
    before = last = np.zeros(height + 1, np.int16)
    for d in range(height + width - 1):
        top, end = max(0, d - width + 1), min(d, height - 1) + 1
        left, up, corner = last[top + 1:end + 1], last[top:end], before[top:end]
        by_left, by_up = np.abs(up - corner), np.abs(left - corner)
        by_corner = np.abs(left + up - 2 * corner)
        guess = np.where((by_left <= by_up) & (by_left <= by_corner), left, np.where(by_up <= by_corner, up, corner))
        for kind, rows in others:
            other = (0, left, up, (left + up) >> 1)[kind]
            np.copyto(guess, other, where=rows[top:end])
        first = top * (width - 1) + d
        line = slice(first, first + (end - top - 1) * (width - 1) + 1, max(width - 1, 1))
        now = np.zeros(height + 1, np.int16)
        now[top + 1:end + 1] = (flat[line] + guess) & 0xFF
        out[line] = now[top + 1:end + 1]
        before, last = last, now
    return out.reshape(height, width)


def _unfilter(raw: np.ndarray, height: int, width: int) -> np.ndarray:
    """Pixels from rows that each start with the number of their filter."""
    rows = raw.reshape(height, width + 1)
    kinds, data = rows[:, 0], np.ascontiguousarray(rows[:, 1:])
    if not kinds.any():
        return data
    if kinds.max() > 4:
        raise PngError("bad_filter")
    if kinds.max() > 2:
        return _average_or_paeth(kinds, data)
    out = np.empty((height, width), dtype=np.uint8)
    prior = np.zeros(width, dtype=np.uint8)
    for y, kind in enumerate(kinds):
        out[y] = (data[y], np.cumsum(data[y], dtype=np.uint8), data[y] + prior)[kind]
        prior = out[y]
    return out


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of an 8-bit greyscale PNG as a (height, width) uint8 array.

    Raises ``PngError`` with reason 'empty', 'not_png', 'truncated', 'bad_crc',
    'unsupported_format', 'corrupt_data' or 'bad_filter'.
    """
    if not data:
        raise PngError("empty")
    if len(data) < 8 or data[:8] != PNG_SIGNATURE:
        raise PngError("not_png" if len(data) >= 8 else "truncated")
    pos, header, idat, ended = 8, None, [], False
    n = len(data)
    while pos < n:
        if pos + 8 > n:
            raise PngError("truncated")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("bad_crc")
        if header is None and kind != b"IHDR":
            raise PngError("corrupt_data")
        if kind == b"IHDR":
            if length != 13:
                raise PngError("corrupt_data")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if not ended or header is None:
        raise PngError("truncated")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour != 0 or interlace != 0:
        raise PngError("unsupported_format")
    if width == 0 or height == 0:
        raise PngError("corrupt_data")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        raise PngError("corrupt_data") from None
    if len(raw) != height * (width + 1):
        raise PngError("corrupt_data")
    return _unfilter(np.frombuffer(raw, dtype=np.uint8), height, width)


def encode_png(pixels: np.ndarray) -> bytes:
    """An 8-bit greyscale PNG of a (height, width) array, every row unfiltered."""
    img = np.asarray(pixels, dtype=np.uint8)
    h, w = img.shape

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    raw = np.hstack([np.zeros((h, 1), dtype=np.uint8), img]).tobytes()
    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


DECODED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("pixels", T.ArrayType(T.IntegerType())),
    T.StructField("error", T.StringType())])
COUNTED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("error", T.StringType())])


def _decode_batches(batches, counts_only: bool):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        stop = 0
        while stop < len(paths):
            start, size = stop, 0
            hs, ws, errs, arrays = [], [], [], []
            while stop < min(start + IMAGES_PER_BATCH, len(paths)) and size < BATCH_BYTES:
                blob = contents[stop].as_py()
                stop += 1
                try:
                    img = decode_png(blob or b"")
                    hs.append(img.shape[0])
                    ws.append(img.shape[1])
                    errs.append(None)
                    flat = img.reshape(-1)
                    arrays.append(np.bincount(flat, minlength=256).astype(np.int64) if counts_only
                                  else flat.astype(np.int32))
                    size += arrays[-1].nbytes
                except PngError as e:
                    hs.append(None)
                    ws.append(None)
                    errs.append(e.reason)
                    arrays.append(None)
            lengths = [0 if a is None else len(a) for a in arrays]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            dtype = np.int64 if counts_only else np.int32
            values = (np.concatenate([a for a in arrays if a is not None]) if any(a is not None for a in arrays)
                      else np.array([], dtype=dtype))
            mask = pa.array([a is None for a in arrays])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths[start:stop], pa.string()), pa.array(hs, pa.int32()), pa.array(ws, pa.int32()),
                 lists, pa.array(errs, pa.string())],
                names=["path", "height", "width", "counts" if counts_only else "pixels", "error"])


def _png_rows(files: DataFrame) -> DataFrame:
    return files.where(is_png_path("path")).select("path", "content")


def decode_png_files(files: DataFrame) -> DataFrame:
    """Every '.png' file decoded: path, image_index, height, width, pixels, error.

    ``error`` is null for decoded images; for other files it holds the reason
    and the image columns are null.  Non-'.png' paths are ignored.
    """
    out = _png_rows(files).mapInArrow(lambda it: _decode_batches(it, False), DECODED)
    return out.select("path", base_name("path").alias("image_index"), "height", "width", "pixels", "error")


def png_intensity_counts(files: DataFrame) -> DataFrame:
    """Every '.png' file reduced to 256 intensity counts where it is decoded."""
    out = _png_rows(files).mapInArrow(lambda it: _decode_batches(it, True), COUNTED)
    return out.select("path", base_name("path").alias("image_index"), "height", "width", "counts", "error")


def images(decoded: DataFrame) -> DataFrame:
    """Decoded rows only, without the error column."""
    return decoded.where(F.col("error").isNull()).drop("error")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Undecodable files with their reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
