"""Helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Limits the size of a task's intermediate arrays, which are several times larger than the text.
MAX_SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Batches:
    """Yield slices with at most ``max_bytes`` of ``column``. An oversized row gets its own slice."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            offsets = (
                values.offsets.to_numpy().astype(np.int64)
                * values.type.value_type.byte_width
            )
        else:
            offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: pa.Array, wide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes (64-bit if ``wide``, otherwise 32-bit) and per-text offsets.

    Texts are lowercased and split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty word.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hash_fn = xxhash.xxh3_64_intdigest if wide else xxhash.xxh32_intdigest
    hashes = np.fromiter(
        map(hash_fn, unique_words), np.uint64 if wide else np.uint32, len(unique_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )
