"""Pack token ids into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than the sequence length are split. Segments are placed longest first into the
fullest sequence that can hold them, found with a segment tree over remaining capacities (Ding et
al., "Fewer truncations improve language modeling", 2024). Each task packs its documents in pools of
a few thousand sequences, which adds about as little padding as global packing and avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.llm.batches import (
    Batches,
    from_bytes,
    lengths_to_offsets,
    positions_in_runs,
    iter_rows,
    find_run_starts,
    slice_batches,
    to_bytes,
)
from platerank.llm.bpe import Vocabulary
from platerank.llm.tables import select_id_and_text, read_corpus
from platerank.sources.scratch import output_folder
from platerank.sources.store import VersionStore

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 4 << 20
END_OF_TEXT = "<|endoftext|>"

# input_ids and position_ids are both stored as little-endian uint16.
TOKEN_DTYPE = np.dtype("<u2")

PACKED_SCHEMA = (
    "sequence_id bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_numbers array<bigint>, "
    "doc_offsets array<bigint>"
)


class CapacitySegmentTree:
    """Index of open sequences by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, seq_id: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self.sequences[remaining].append(seq_id)
        self._set(remaining, remaining)

    def take_best(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as ``(seq_id, remaining)``, or return None if none fits."""
        if self.tree[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < size)
        remaining = node - self.leaves
        seq_id = self.sequences[remaining].pop()
        if not self.sequences[remaining]:
            self._set(remaining, 0)
        return seq_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self.leaves + remaining
        while node and self.tree[node] != value:
            self.tree[node] = value
            value = max(value, self.tree[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each segment's zero-based sequence index. Equal sizes are placed in input order."""
    capacity_tree = CapacitySegmentTree(capacity)
    assignments = [0] * len(sizes)
    num_sequences = 0
    for segment in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        seq_id, remaining = capacity_tree.take_best(sizes[segment]) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, seq_id + 1)
        capacity_tree.add(seq_id, remaining - sizes[segment])
        assignments[segment] = seq_id
    return assignments


def _iter_pools(
    encoded_batches: Iterable[tuple[pa.RecordBatch, pa.ListArray]], pool_tokens: int
) -> Iterator[tuple]:
    doc_ids, token_ids = [], []
    for batch, batch_token_ids in encoded_batches:
        doc_ids.append(batch["doc_id"])
        token_ids.append(batch_token_ids)
        if sum(len(chunk.values) + len(chunk) for chunk in token_ids) >= pool_tokens:
            yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_ids)
            doc_ids, token_ids = [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_ids)


def _pack_pool(
    doc_ids: pa.Array, token_ids: pa.ListArray, seq_len: int, eos_id: int, base_id: int
) -> pa.RecordBatch:
    token_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.values.to_numpy().astype(TOKEN_DTYPE), token_offsets[1:], eos_id
    )
    token_offsets += np.arange(len(token_offsets))

    doc_idx = np.repeat(
        np.arange(len(token_ids)), -(-np.diff(token_offsets) // seq_len)
    )
    doc_offsets = positions_in_runs(doc_idx) * seq_len
    sizes = np.minimum(np.diff(token_offsets)[doc_idx] - doc_offsets, seq_len)
    seq_idx = np.array(best_fit_decreasing(sizes.tolist(), seq_len))
    order = np.lexsort((-sizes, seq_idx))
    seq_idx = seq_idx[order]
    doc_idx = doc_idx[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]

    first_segments = find_run_starts(seq_idx)
    cumulative_sizes = lengths_to_offsets(sizes)
    segment_starts = cumulative_sizes[:-1] - cumulative_sizes[first_segments][seq_idx]
    input_ids = np.full((len(first_segments), seq_len), eos_id, TOKEN_DTYPE)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(seq_len, dtype=TOKEN_DTYPE)
    copy_ranges = np.stack(
        [seq_idx, segment_starts, token_offsets[doc_idx] + doc_offsets, sizes], axis=1
    )
    for row, dst, src, n in copy_ranges.tolist():
        input_ids[row, dst : dst + n] = tokens[src : src + n]
        position_ids[row, dst : dst + n] = positions[:n]

    row_idx = np.arange(len(first_segments) + 1)
    list_offsets = np.append(first_segments, len(seq_idx))
    segment_ends = (segment_starts + sizes).astype(np.int32)

    def to_binary_rows(matrix: np.ndarray) -> pa.Array:
        return from_bytes(
            matrix.ravel(), row_idx * seq_len * TOKEN_DTYPE.itemsize
        ).cast(pa.binary())

    return pa.record_batch(
        {
            "sequence_id": base_id + row_idx[:-1],
            "n_tokens": segment_ends[list_offsets[1:] - 1],
            "input_ids": to_binary_rows(input_ids),
            "position_ids": to_binary_rows(position_ids),
            "cu_seqlens": pa.ListArray.from_arrays(
                list_offsets + row_idx, np.insert(segment_ends, first_segments, 0)
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids.take(doc_idx)),
            "doc_numbers": pa.ListArray.from_arrays(list_offsets, base_id + doc_idx),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets),
        }
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    seq_len: int = SEQUENCE_TOKENS,
    pool_tokens: int = POOL_TOKENS,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of ``seq_len`` tokens.

    ``n_tokens`` counts the non-padding tokens. ``input_ids`` and ``position_ids`` each hold one
    binary-encoded matrix row. Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``, and its
    position ids restart at 0. It starts at token ``doc_offsets[i]`` of the input row with surrogate
    key ``doc_numbers[i]`` and id ``doc_ids[i]``, so rows with null or duplicate ids remain distinct
    and each is packed exactly once.

    Every document ends with ``eos_token``, which is also the padding token; a null or empty text
    produces only that token. Extra columns are ignored, and empty input produces no sequences.
    Which documents share a sequence depends on how the input is partitioned.
    """
    max_size = np.iinfo(TOKEN_DTYPE).max + 1
    if not 0 < seq_len <= max_size or len(vocabulary.pieces) > max_size:
        raise ValueError(
            f"The length and the vocabulary's size must be between 1 and {max_size}."
        )
    eos_id = vocabulary.specials[eos_token.encode()]

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 33
        for doc_ids, token_ids in _iter_pools(
            vocabulary.encode_batches(batches), pool_tokens
        ):
            packed = _pack_pool(doc_ids, token_ids, seq_len, eos_id, next_id)
            next_id += max(packed.num_rows, len(token_ids))
            yield packed

    return select_id_and_text(documents).mapInArrow(pack_partition, PACKED_SCHEMA)


def write_packed(packed: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Atomically overwrite the ``packed_sequences`` table and return the written data."""
    spark = packed.sparkSession
    with VersionStore(
        spark, f"{output_folder(spark, out_dir)}/packed_sequences"
    ).commit() as version_dir:
        packed.write.parquet(version_dir, compression="zstd")
    return spark.read.schema(PACKED_SCHEMA).parquet(version_dir)


def as_matrix(rows: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of a stored batch's ``input_ids`` or ``position_ids``."""
    data, offsets = to_bytes(rows)
    return data.view(TOKEN_DTYPE).reshape(
        len(rows), np.diff(offsets).max(initial=0) // TOKEN_DTYPE.itemsize
    )


def unpack_documents(packed: DataFrame) -> DataFrame:
    """Reassemble each packed document as ``(doc_id, ids)``, without its trailing EOS token."""

    def split_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "input_ids"):
            segments = [
                np.frombuffer(row, TOKEN_DTYPE)[start:end].astype(np.int32)
                for row, cu_seqlens in iter_rows(
                    [batch.select(["input_ids", "cu_seqlens"])]
                )
                for start, end in zip(cu_seqlens, cu_seqlens[1:])
            ]
            doc_columns = {
                name[:-1]: batch[name].flatten() for name in batch.column_names[2:]
            }
            yield pa.record_batch(
                {**doc_columns, "ids": pa.array(segments, pa.list_(pa.int32()))}
            )

    return (
        packed.select(
            "input_ids", "cu_seqlens", "doc_ids", "doc_numbers", "doc_offsets"
        )
        .mapInArrow(
            split_segments,
            "doc_id bigint, doc_number bigint, doc_offset bigint, ids array<int>",
        )
        .groupBy("doc_number", "doc_id")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(doc_offset, ids))).ids) AS ids"
            )
        )
        .selectExpr("doc_id", "slice(ids, 1, size(ids) - 1) AS ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents, pack them into training sequences, and write the result."""
    return write_packed(
        pack_documents(read_corpus(spark, data_dir), Vocabulary()), out_dir
    )
