"""HyperMinHash sketches of sets of 64-bit hashes, their bands and Jaccard estimates.

The hash range is cut into equal buckets. Each bucket keeps the smallest hash
that falls into it as a 16-bit register: the number of leading zero bits
(6 bits) and the bits that follow the first one (10 bits), as a floating-point
number does. Two sets agree in a bucket with a chance close to their Jaccard
similarity.

A small set leaves buckets empty. An empty bucket takes the register of another
bucket, found along a fixed random path, so small sets agree in a bucket just
as often as large ones.
"""

from __future__ import annotations

import numpy as np

from moodflow.llm.words import mix

BUCKETS = 256
MANTISSA_BITS = 10
#: 32 bands of 8 registers: sets of similarity 0.85 share a band with a chance of 0.99996, of 0.5 with 0.12.
BANDS = 32

_STEPS = 24
_PATHS = (mix(np.arange(1, BUCKETS * _STEPS + 1, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64).reshape(BUCKETS, _STEPS)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of one set, given as sorted distinct 64-bit hashes (at least one)."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    bucket = (hashes >> shift).astype(np.int64)
    leads = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = hashes[leads] << np.uint64(64 - int(shift))
    fraction, exponent = np.frexp((rest >> np.uint64(12)).astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    registers = np.zeros(BUCKETS, dtype=np.uint16)
    registers[bucket[leads]] = ((52 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    filled = np.zeros(BUCKETS, dtype=bool)
    filled[bucket[leads]] = True
    if len(leads) < BUCKETS:
        empty = np.flatnonzero(~filled)
        on_path = filled[_PATHS[empty]]
        found = _PATHS[empty, on_path.argmax(axis=1)]
        occupied = bucket[leads]
        following = occupied[np.searchsorted(occupied, empty) % len(occupied)]
        registers[empty] = registers[np.where(on_path.any(axis=1), found, following)]
    return registers


def bands(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch (one sketch a row)."""
    parts = registers.reshape(len(registers), BANDS, -1).astype(np.uint64)
    keys = np.zeros(parts.shape[:2], dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x100000001B3) + parts[:, :, k])
    return keys


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates for pairs of sketches (one pair a row), less the agreement expected by chance.

    Registers of unrelated sets of n and m elements agree in about
    0.17 * 2**-10 * 4x / (1 + x)**2 of the buckets, with x = n / m.
    """
    ratio = size_a / size_b
    chance = 0.1699 * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def margin(similar: float, size: np.ndarray) -> np.ndarray:
    """How far an estimate may fall below a true similarity: five standard deviations.

    A sketch of fewer elements than buckets tells no more than its elements do, and
    borrowed registers repeat what others say, so a sketch counts as half its buckets.
    """
    return 5 * np.sqrt(similar * (1 - similar) / np.minimum(size, BUCKETS / 2))
