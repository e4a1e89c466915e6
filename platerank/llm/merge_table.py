"""Vectorized byte-level BPE using speculative encoding and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder
therefore tokenizes by greedy longest match, verifies all adjacent pairs, and falls back to
iterative merging only for words that fail verification.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from platerank.llm.batches import positions_in_runs, find_run_starts

# Long words are matched in chunks. Pairs that span a chunk boundary are verified like any other.
_CHUNK_BYTES = 64
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules. ``pieces`` holds each token's bytes by id; ``merges`` holds pairs of ids.

    ``speculate`` and ``merge`` return one entry per byte: the token id at each token's first byte
    and -1 elsewhere.
    """

    def __init__(
        self, pieces: Sequence[bytes], merges: Sequence[tuple[int, int]]
    ) -> None:
        piece_to_id = {
            piece: token for token, piece in reversed(list(enumerate(pieces)))
        }
        left, right = np.array(merges, np.int64).reshape(-1, 2).T
        self.byte_tokens = np.array(
            [piece_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self.merged = np.array(
            [piece_to_id[pieces[a] + pieces[b]] for a, b in merges], np.int32
        )
        self.pairs = pd.Index(left * len(pieces) + right)

        # Per token: the rank of the merge that creates it (-1 for a byte) and its two children.
        ranks = np.arange(len(merges))
        self.born, self.left, self.right = np.full((3, len(pieces)), -1, np.int32)
        self.born[self.merged], self.left[self.merged], self.right[self.merged] = (
            ranks,
            left,
            right,
        )
        in_order = np.maximum(self.born[left], self.born[right]) < ranks
        if not (in_order & (self.born[self.merged] == ranks)).all():
            raise ValueError(
                "Each token must come from one merge, after those of its halves."
            )
        if not self.compatible(left, right, until=ranks).all():
            raise ValueError("Each token must be the encoding of its own bytes.")

        # Build a trie in which edge n leads to node n + 1 and is keyed by 256 * parent + byte.
        edges: dict[int, int] = {}
        terminal_nodes = {}
        for token in (*self.byte_tokens.tolist(), *self.merged.tolist()):
            node = 0
            for byte in pieces[token]:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_nodes[node] = token
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.node_tokens = np.full(len(edges) + 1, -1, np.int32)
        self.node_tokens[list(terminal_nodes)] = list(terminal_nodes.values())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``data`` delimited by ``offsets``; return tokens and token offsets."""
        word_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        tokens = self.speculate(data, offsets)

        token_starts = np.flatnonzero(tokens >= 0)
        same_word = np.flatnonzero(
            word_ids[token_starts[1:]] == word_ids[token_starts[:-1]]
        )
        left_pos = token_starts[same_word]
        right_pos = token_starts[same_word + 1]
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[left_pos[~self.compatible(tokens[left_pos], tokens[right_pos])]]
        ] = True

        fallback_mask = failed[word_ids]
        tokens[fallback_mask] = self.merge(data[fallback_mask], word_ids[fallback_mask])
        token_starts = np.flatnonzero(tokens >= 0)
        return tokens[token_starts], np.searchsorted(token_starts, offsets)

    def speculate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word left to right by greedy longest match."""
        long_words = np.flatnonzero(np.diff(offsets) > _CHUNK_BYTES)
        split_points = (
            np.arange(offsets[i], offsets[i + 1], _CHUNK_BYTES)[1:] for i in long_words
        )
        chunk_offsets = np.sort(np.concatenate([offsets, *split_points]))
        start, end = chunk_offsets[:-1], chunk_offsets[1:]

        tokens = np.full(len(data), -1, np.int32)
        while len(start):
            next_start = start.copy()
            active = np.arange(len(start))
            pos = start
            node = np.zeros_like(start)
            while len(active):
                node = self.edges.get_indexer(256 * node + data[pos]) + 1
                pos = pos + 1
                token = self.node_tokens[node]
                matched = np.flatnonzero(token >= 0)
                tokens[start[active[matched]]], next_start[active[matched]] = (
                    token[matched],
                    pos[matched],
                )
                remaining = np.flatnonzero((node > 0) & (pos < end[active]))
                active = active[remaining]
                pos = pos[remaining]
                node = node[remaining]
            start = next_start[next_start < end]
            end = end[next_start < end]
        return tokens

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        until: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below ``until`` would cross its boundary.

        The tokens' merges are undone in reverse order. At each step, the two subtokens adjacent to
        the boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self._rank(left, right) < until
            is_compatible[active[crosses_boundary]] = False
            left_rank = self.born[left]
            right_rank = self.born[right]
            undo_left = left_rank > right_rank
            # Merges of equal rank are applied left to right.
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
            remaining = np.flatnonzero(~crosses_boundary & (right >= 0))
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            until = until[remaining]
        return is_compatible

    def merge(self, data: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE, repeatedly applying each word's lowest-rank merge wherever it occurs."""
        result = np.full(len(data), -1, np.int32)
        tokens = self.byte_tokens[data]
        position = np.arange(len(data), dtype=np.int32)
        rank = np.full(len(data), _NO_MERGE_RANK, np.int32)
        stale = np.arange(len(data) - 1)
        while len(tokens):
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            rank[stale] = self._rank(tokens[stale], tokens[stale + 1])
            word_starts = find_run_starts(word_ids)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_rank < _NO_MERGE_RANK
            done = np.flatnonzero(~is_active)
            result[position[done]] = tokens[done]

            merge_idx = np.flatnonzero(is_active & (rank == min_rank))
            # Pairs overlap in a run such as "aaaa", so merge only every other one.
            merge_idx = merge_idx[
                positions_in_runs(merge_idx - np.arange(len(merge_idx))) % 2 == 0
            ]
            tokens[merge_idx], rank[merge_idx], is_active[merge_idx + 1] = (
                self.merged[rank[merge_idx]],
                -1,
                False,
            )

            remaining = np.flatnonzero(is_active)
            tokens = tokens[remaining]
            position = position[remaining]
            word_ids = word_ids[remaining]
            rank = rank[remaining]
            merge_idx = np.flatnonzero(rank < 0)
            rank[merge_idx] = _NO_MERGE_RANK
            stale = np.concatenate(
                [merge_idx[merge_idx > 0] - 1, merge_idx[merge_idx < len(tokens) - 1]]
            )
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self.pairs.get_indexer(left.astype(np.int64) * len(self.born) + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)
