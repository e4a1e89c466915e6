"""Order MinHash sketches of word sequences (Marçais et al., 2019).

A sketch consists of the few shingles with the lowest hashes, in text order. Repeated shingles are
distinguished by occurrence number. Two texts therefore share a sketch only if they share shingles
with similar frequencies and in the same order, which makes sketches a proxy for edit similarity.
"""

from __future__ import annotations

import numpy as np

from platerank.llm.batches import positions_in_runs

SHINGLE_WORDS = 5
SHINGLES_PER_SKETCH = 3
# Texts with 80% of their shingles aligned share a given sketch with probability about (2/3)^3. With
# 32 sketches, the false negative rate is 1 in 75,000 for such pairs and far lower for closer ones.
NUM_SKETCHES = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_CHUNK = 1 << 20


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


_SALTS = _mix_hash(_mix_hash(np.arange(1, NUM_SKETCHES + 1, dtype=np.uint64)))
_MULTIPLIERS = _SALTS.astype(np.uint32) | np.uint32(1)


def hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Hash each five-word shingle, in text order. Shorter texts produce a single shingle."""
    num_shingles = max(len(word_hashes) - SHINGLE_WORDS, 0) + 1
    hashes = np.ones(num_shingles, np.uint64)
    for offset in range(min(len(word_hashes), SHINGLE_WORDS)):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    return _mix_hash(hashes)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique. A shingle's nth occurrence has the same hash in every text."""
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return shingles
    dup_idx = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(shingles), mode="clip") == shingles
    )
    dup_idx = dup_idx[np.argsort(shingles[dup_idx], kind="stable")]
    labeled = shingles.copy()
    labeled[dup_idx] += _mix_hash(
        positions_in_runs(shingles[dup_idx]).astype(np.uint64) * shingles[dup_idx]
    )
    return labeled


def compute_sketches(shingles: np.ndarray) -> np.ndarray:
    """Return ``NUM_SKETCHES`` Order MinHash sketches, each as a 64-bit hash."""
    labeled = label_occurrences(shingles).astype(np.uint32)
    selected_idx = np.empty(
        (NUM_SKETCHES, min(SHINGLES_PER_SKETCH, len(shingles))), np.int64
    )
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(shingles))
    for start in range(0, NUM_SKETCHES, chunk_size):
        hashes = _MULTIPLIERS[start : start + chunk_size, None] * labeled
        for min_idx in selected_idx[start : start + chunk_size].T:
            min_idx[:] = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), min_idx] = 0xFFFFFFFF
    selected_idx.sort(axis=1)

    sketches = _SALTS
    for selected_shingles in shingles[selected_idx].T:
        sketches = sketches * _HASH_MULTIPLIER + selected_shingles
    return sketches.view(np.int64)
