"""Verify near duplicates within one task using an exact overlap bound, then banded alignment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from platerank.llm.order_minhash import label_occurrences

_SCAN_OFFSETS = np.arange(64)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    Tracks the furthest row reached on each diagonal for each edit count. The band is limited to
    diagonals that can still reach the end with the remaining edits (Ukkonen, 1985).
    """
    end_diagonal = len(b) - len(a)
    if abs(end_diagonal) > max_edits:
        return False
    center = max_edits + 1
    diagonals = np.arange(-center, center + 1)
    last_rows = np.minimum(len(a), len(b) - diagonals)
    furthest = np.where(diagonals == 0, -1, -2 * center)
    for edits in range(max_edits + 1):
        low = center + max(-edits, end_diagonal - (max_edits - edits), -len(a))
        high = center + min(edits, end_diagonal + (max_edits - edits), len(b)) + 1
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_rows[low:high]
        )
        furthest[low:high] = rows
        matches = a.take(rows, mode="clip") == b.take(
            rows + diagonals[low:high], mode="clip"
        )

        active = low + matches.nonzero()[0]
        while len(active):
            lookahead = furthest[active, None] + _SCAN_OFFSETS
            mismatches = a.take(lookahead, mode="clip") != b.take(
                lookahead + diagonals[active, None], mode="clip"
            )
            mismatches |= lookahead >= last_rows[active, None]
            stopped = mismatches.any(axis=1)
            furthest[active] += np.where(
                stopped, mismatches.argmax(axis=1), len(_SCAN_OFFSETS)
            )
            active = active[~stopped]
        if furthest[center + end_diagonal] == len(a):
            return True
    return False


class OverlapIndex:
    """Index for computing the intersection size of one set with every other set.

    Frequent elements are stored in a bit matrix and rare ones in sparse lists. Elements that occur
    in only one set are dropped.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_frequent = counts > max(1, len(sets) // 16)
        bits = np.zeros((len(sets), -(-is_frequent.sum() // 64) * 64), bool)
        bits[
            set_ids[is_frequent[ids]],
            (np.cumsum(is_frequent) - 1)[ids[is_frequent[ids]]],
        ] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)

        is_rare = ~is_frequent & (counts > 1)
        self.owners = set_ids[is_rare[ids]]
        self.ids = np.cumsum(is_rare)[ids[is_rare[ids]]]
        self.bounds = np.searchsorted(self.owners, np.arange(len(sets) + 1))

    def shared_with(self, probe: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at index ``probe``."""
        in_probe = np.zeros(len(self.ids) + 1, bool)
        in_probe[self.ids[self.bounds[probe] : self.bounds[probe + 1]]] = True
        overlaps = np.bincount(
            self.owners[in_probe[self.ids]], minlength=len(self.bits)
        )
        overlaps += np.bitwise_count(self.bits & self.bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        overlaps[probe] = self.sizes[probe]
        return overlaps


def merge_similar(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    probes: Sequence[int],
    core_label: int,
    min_similarity: float,
) -> np.ndarray:
    """Merge each probe's cluster with those of all similar texts and return the updated labels.

    Texts that share a label are already connected, so they are not aligned. Probes after the first
    are skipped once they have ``core_label``, because texts outside that cluster probe them.
    """
    labels = np.array(labels)
    overlap_index = OverlapIndex([label_occurrences(shingles) for shingles in texts])
    unprobed = np.ones(len(texts), bool)
    for i, probe in enumerate(probes):
        if i and labels[probe] == core_label:
            continue
        unprobed[probe] = False
        max_lengths = np.maximum(overlap_index.sizes, overlap_index.sizes[probe])
        max_edits = (max_lengths * (1 - min_similarity) + 1e-6).astype(np.int64)
        slack = overlap_index.shared_with(probe) - (max_lengths - max_edits)
        candidates = np.flatnonzero(unprobed & (slack >= 0))
        candidates = candidates[np.argsort(-slack[candidates])]
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if within_edit_distance(
                texts[probe], texts[candidate], int(max_edits[candidate])
            ):
                target_label, source_label = sorted(
                    (labels[probe], labels[candidate]),
                    key=lambda label: label != core_label,
                )
                labels[labels == source_label] = target_label
    return labels
