"""Made-up greyscale fingerprint images for tests, encoded as PNG without Pillow."""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_row(row: np.ndarray, prior: np.ndarray, ftype: int) -> bytes:
    r, up = row.astype(int), prior.astype(int)
    left = np.concatenate([[0], r[:-1]])
    upleft = np.concatenate([[0], up[:-1]])
    if ftype == 0:
        f = r
    elif ftype == 1:
        f = r - left
    elif ftype == 2:
        f = r - up
    elif ftype == 3:
        f = r - (left + up) // 2
    else:
        f = r - np.array([_paeth(a, b, c) for a, b, c in zip(left, up, upleft)])
    return bytes([ftype]) + (f & 0xFF).astype(np.uint8).tobytes()


def encode_png(a: np.ndarray, ftype: int = 0) -> bytes:
    """8-bit greyscale PNG of ``a``, every row written with filter ``ftype`` (0-4)."""
    a = np.clip(np.rint(a), 0, 255).astype(np.uint8)
    h, w = a.shape
    prior = np.zeros(w, dtype=np.uint8)
    raw = b""
    for row in a:
        raw += _filter_row(row, prior, ftype)
        prior = row

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def ridge_image(points=(), alpha: float = 0.6, period: float = 9.0, n: int = 128, noise: float = 0.0,
                seed: int = 0, field=None) -> np.ndarray:
    """Dark ridges on white inside an elliptical print.

    The ridge phase is a plane wave at angle ``alpha`` plus ``s * atan2(y - py, x - px)``
    for each planted point ``(px, py, s)``: each such term starts one extra ridge
    at the point, so a minutia lies there. ``field`` replaces the plane wave
    with any phase function of (x, y).
    """
    y, x = np.mgrid[0:n, 0:n].astype(float)
    phase = field(x, y) if field is not None else 2 * np.pi / period * (x * np.cos(alpha) + y * np.sin(alpha))
    for px, py, s in points:
        phase = phase + s * np.arctan2(y - py, x - px)
    a = 127.5 + 110 * np.cos(phase) + np.random.default_rng(seed).normal(0, noise, phase.shape)
    outside = ((x - n / 2) / (0.45 * n)) ** 2 + ((y - n / 2) / (0.48 * n)) ** 2 > 1
    a[outside] = 255
    return np.clip(a, 0, 255)
