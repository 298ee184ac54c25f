"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from shopledger.llm.arrays import sliding_uint64, run_offsets

_GRAM_BYTES = 8


def compute_bucket_pointers(
    data: np.ndarray, bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes and return the bucket pointer for each position.

    A bucket pointer is the start index of the suffix's bucket in the suffix array. Pointers follow byte order,
    so equal prefixes have equal pointers. They are undefined for suffixes with fewer than ``depth`` bytes
    before the next offset in ``bounds``.

    Suffixes are initially bucketed by their first q bytes. A bucket with a common k-byte prefix is then sorted
    by the pointers at offsets k, 2k, ..., without rereading the text. Pointers are updated in place, so each
    refinement builds on the previous ones and multiplies k. Singleton buckets need no further refinement.
    """
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)
    sorted_depth = min(_GRAM_BYTES, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    ngrams = sliding_uint64(data, ">")[suffixes] >> 8 * (_GRAM_BYTES - sorted_depth)
    suffixes = _split_buckets(pointers, suffixes, ngrams)
    pointer_bits = max(1, len(data).bit_length())
    while sorted_depth < depth and len(suffixes):
        next_depth = min(depth, sorted_depth * (63 // pointer_bits))
        suffixes = suffixes[suffix_lengths[suffixes] >= next_depth]
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            # Clamp the last offset to overlap the previous one, so bytes beyond the depth do not affect the order.
            keys <<= pointer_bits
            keys |= pointers[min(offset, next_depth - sorted_depth) :][suffixes]
        suffixes = _split_buckets(pointers, suffixes, keys)
        sorted_depth = next_depth
    return pointers


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort by ``keys``, update ``pointers`` in place, and return the suffixes that still share a bucket.

    Input and output suffixes are ordered by bucket, and ``keys`` must preserve that order.
    """
    old_pointers = pointers[suffixes]
    order = np.argsort(keys)
    suffixes = suffixes[order]
    old_bounds = run_offsets(old_pointers)
    new_bounds = run_offsets(keys[order])
    shifts = np.repeat(
        old_pointers[old_bounds[:-1]] - old_bounds[:-1], np.diff(old_bounds)
    )
    bucket_sizes = np.diff(new_bounds)
    pointers[suffixes] = np.repeat(
        new_bounds[:-1] + shifts[new_bounds[:-1]], bucket_sizes
    )
    shares_bucket = np.ones(len(suffixes), bool)
    shares_bucket[new_bounds[:-1][bucket_sizes == 1]] = False
    return suffixes[shares_bucket]
