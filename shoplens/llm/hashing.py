"""Hashes of many spans of one text at once."""

from __future__ import annotations

import numpy as np

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=_U64)
_powers = {"up": np.ones(1, _U64), "down": np.ones(1, _U64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        step = np.full(2 * n, _BASE if kind == "up" else pow(_BASE, -1, 2**64), _U64)
        step[0] = 1
        _powers[kind] = np.cumprod(step, dtype=_U64)
    return _powers[kind][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    return values ^ (values >> _U64(29))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Polynomial hash sums of every prefix of ``data``, for :func:`span_hashes`."""
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(values[data] * _power("up", len(data)), dtype=_U64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[stops] - sums[starts]) * _power("down", len(sums))[starts])
