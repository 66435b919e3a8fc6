"""Compact storage of number arrays inside binary columns."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers, one byte plane after another; unsigned ones take the width that the largest needs."""
    if numbers.dtype.kind == "u" and len(numbers):
        numbers = numbers.astype(np.min_scalar_type(numbers.max()))
    numbers = np.ascontiguousarray(numbers)
    width = numbers.dtype.itemsize
    planes = numbers.view(np.uint8).reshape(-1, width).T
    return zstandard.ZstdCompressor(level=1).compress(bytes([width]) + planes.tobytes())


def unpack(packed: bytes, dtype: str | None = None) -> np.ndarray:
    """The numbers again, as unsigned ones of the packed width unless ``dtype`` names another type of that width."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    width = int(data[0])
    return np.ascontiguousarray(data[1:].reshape(width, -1).T).view(dtype or f"<u{width}").ravel()
