"""NumPy helpers for runs, ranges and rolling hashes. Unsigned integer overflow is intentional."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh64_intdigest

# An odd multiplier (2**64 divided by the golden ratio) and its inverse modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Any polynomial hash modulo 2**64 collides on a long Thue-Morse string and its complement.
_MAX_POLYNOMIAL_LENGTH = 256


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    boundaries = np.concatenate([starts, stops])
    order = np.argsort(boundaries, kind="stable")
    depths = np.cumsum(np.where(order < len(starts), 1, -1))
    return np.repeat(
        np.append(False, depths > 0), np.diff(boundaries[order], prepend=0, append=size)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``values[start:stop]``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.cumprod(np.full(len(values), HASH_BASE)) * values, out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE_INVERSE))[starts]
    sizes = stops - starts
    hashes = mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers
    ) + sizes.astype(np.uint64)
    for span in np.flatnonzero(sizes > _MAX_POLYNOMIAL_LENGTH):
        hashes[span] = xxh64_intdigest(values[starts[span] : stops[span]])
    return hashes


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of length ``width``. Bytes are read eight at a time."""
    initial_width = (
        8 if values.dtype == np.uint8 and min(width, len(values)) >= 8 else 1
    )
    if initial_width > 1:
        values = np.ndarray(len(values) - 7, "<u8", values, strides=1)
    hashes = values * HASH_BASE
    for step in _doubling_shifts(initial_width, width):
        hashes = (
            hashes[:-step] * np.uint64(pow(int(HASH_BASE), step, 1 << 64))
            + hashes[step:]
        )
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_shifts(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_shifts(current_width: int, target_width: int) -> Iterator[int]:
    """Yield shifts that double a window up to ``target_width``; the last two halves may overlap."""
    while current_width < target_width:
        yield (step := min(current_width, target_width - current_width))
        current_width += step
