"""Builds small explicit-VR little-endian DICOM Part 10 files for tests."""

import struct

import numpy as np

LONG = {b"OB", b"OW", b"SQ", b"UN", b"UT"}


def element(group, elem, vr, value: bytes) -> bytes:
    if len(value) % 2:
        value += b"\x00" if vr in (b"UI", b"OB") else b" "
    if vr in LONG:
        return struct.pack("<HH2sHI", group, elem, vr, 0, len(value)) + value
    return struct.pack("<HH2sH", group, elem, vr, len(value)) + value


def build(modality="DX", body_part="CHEST", position="PA", view="PA", patient_id="1234",
          pixels=None, bits=8, syntax="1.2.840.10008.1.2.1", uid="2.25.1", study_date="20260105",
          extra_sequence=False):
    pixels = np.arange(12, dtype=np.uint16).reshape(3, 4) if pixels is None else np.asarray(pixels)
    rows, cols = pixels.shape
    meta_body = (element(0x0002, 0x0001, b"OB", b"\x00\x01")
                 + element(0x0002, 0x0010, b"UI", syntax.encode()))
    meta = element(0x0002, 0x0000, b"UL", struct.pack("<I", len(meta_body))) + meta_body
    ds = element(0x0008, 0x0018, b"UI", uid.encode())
    ds += element(0x0008, 0x0020, b"DA", study_date.encode())
    if modality is not None:
        ds += element(0x0008, 0x0060, b"CS", modality.encode())
    if extra_sequence:
        item = element(0x0008, 0x0100, b"SH", b"CODE")
        ds += struct.pack("<HH2sHI", 0x0008, 0x1032, b"SQ", 0, 0xFFFFFFFF)
        ds += struct.pack("<HHI", 0xFFFE, 0xE000, 0xFFFFFFFF) + item + struct.pack("<HHI", 0xFFFE, 0xE00D, 0)
        ds += struct.pack("<HHI", 0xFFFE, 0xE0DD, 0)
    ds += element(0x0010, 0x0020, b"LO", patient_id.encode())
    if body_part is not None:
        ds += element(0x0018, 0x0015, b"CS", body_part.encode())
    if position is not None:
        ds += element(0x0018, 0x5100, b"CS", position.encode())
    if view is not None:
        ds += element(0x0018, 0x5101, b"CS", view.encode())
    ds += element(0x0028, 0x0010, b"US", struct.pack("<H", rows))
    ds += element(0x0028, 0x0011, b"US", struct.pack("<H", cols))
    ds += element(0x0028, 0x0100, b"US", struct.pack("<H", bits))
    data = pixels.astype(np.uint8 if bits == 8 else "<u2").tobytes()
    ds += element(0x7FE0, 0x0010, b"OB" if bits == 8 else b"OW", data)
    return b"\x00" * 128 + b"DICM" + meta + ds
