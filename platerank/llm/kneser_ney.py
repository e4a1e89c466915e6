"""Task-local building blocks for an interpolated modified Kneser-Ney trigram model.

A trigram "u v w" is stored as the id column ``(v, u, w)`` and a bigram "v w" as ``(v, w)``, so
dropping an n-gram's last id gives its context. Data is sharded by ``v``, which co-locates all the
counts needed for P(w | u v) except the unigrams. The formulas follow Chen and Goodman, 1998.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from platerank.llm.batches import lengths_to_offsets, find_run_starts, hash_words

ID_BITS = 21
ID_SPACE_SIZE = 1 << ID_BITS
START, END, FIRST_WORD = range(3)
# The most frequent ("named") words get compact ids, purely to save space. Any other word's id is
# its 64-bit hash with the sign bit set, so the vocabulary size is unbounded.
NAMED_WORDS = ID_SPACE_SIZE // 2
# Placeholder for a hashed id in a packet's keys.
_HASHED_ID_MARKER = ID_SPACE_SIZE - 1

_FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)
_MAX_BUFFERED_ENTRIES = 2 << 20

# Sorted keys and one value per key.
Entries = tuple[np.ndarray, np.ndarray]
# A matrix with one n-gram per column, and one value per n-gram.
NgramCounts = tuple[np.ndarray, np.ndarray]


def hash_word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed id, which is always negative, and the per-text offsets."""
    hashes, offsets = hash_words(texts, wide=True)
    return hashes.view(np.int64) | np.iinfo(np.int64).min, offsets


class Lexicon:
    """Extracts trigrams from texts and assigns them to shards.

    ``hashes`` lists the words with compact ids, most frequent first, and ``frequencies`` their
    fractions of all tokens. To limit skew, a word too frequent for one shard is salted across
    several, using the preceding word as the salt.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        frequencies: np.ndarray,
        start_frequency: float,
        num_shards: int,
    ):
        self.words = pd.Index(hashes)
        self.shards = num_shards
        shards_per_word = np.clip(
            np.ceil(4 * num_shards * np.r_[start_frequency, 0, frequencies, 0]),
            1,
            num_shards,
        )
        self.spreads = shards_per_word[
            : FIRST_WORD + (shards_per_word[FIRST_WORD:] > 1).sum() + 1
        ].astype(np.int64)

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one trigram per word and end-of-text marker, and each trigram's text index."""
        hashes, offsets = hash_word_ids(texts)
        vocab_indices = self.words.get_indexer(hashes)
        ids = np.where(vocab_indices < 0, hashes, FIRST_WORD + vocab_indices)

        lengths = np.diff(offsets)
        text_indices = np.flatnonzero(lengths)
        last_ids = np.insert(ids, offsets[1:][text_indices], END)
        text_starts = lengths_to_offsets(lengths[text_indices] + 1)[:-1]
        middle_ids = np.roll(last_ids, 1)
        middle_ids[text_starts] = START
        first_ids = np.roll(middle_ids, 1)
        first_ids[text_starts] = START
        return np.stack([middle_ids, first_ids, last_ids]), np.repeat(
            text_indices, lengths[text_indices] + 1
        )

    def spread(self, middle_ids: np.ndarray) -> np.ndarray:
        """Return the number of consecutive shards assigned to each middle word."""
        return np.where(middle_ids < 0, 1, self.spreads.take(middle_ids, mode="clip"))

    def shard(
        self, middle_ids: np.ndarray, first_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each context's shard, or the middle word's first shard without ``first_ids``."""
        return (
            (middle_ids * 2654435761 >> 12) + first_ids % self.spread(middle_ids)
        ) % self.shards

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard."""
        return self.shard(trigrams[0], trigrams[1])


def drop_first_word(trigrams: np.ndarray) -> np.ndarray:
    """Return the trailing bigram of each trigram."""
    return trigrams[::2]


class _NgramKeyEncoder:
    """Encodes a set of n-grams as unique integer keys whose low ``bits`` bits hold the last word.

    Keys of unseen n-grams never collide with those of known ones. The same holds for contexts.
    """

    def __init__(self, ngrams: np.ndarray) -> None:
        self.hashed = pd.Index(pd.unique(ngrams[ngrams < 0]))
        self.bits = (FIRST_WORD + NAMED_WORDS + len(self.hashed)).bit_length()
        # If the vocabulary is too large to fit three ids in a key, dictionary-encode the contexts too.
        self.contexts = None
        if len(ngrams) * self.bits > 63:
            self.contexts = pd.Index(pd.unique(self.keys(ngrams[:-1])))

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        keys = np.zeros(ngrams.shape[1], np.int64)
        for ids in ngrams[:-1]:
            keys = keys << self.bits | self._numbers(ids)
        if self.contexts is not None:
            keys = self.contexts.get_indexer(keys) + 1
        return keys << self.bits | self._numbers(ngrams[-1])

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        codes = ids.copy()
        hashed_indices = np.flatnonzero(ids < 0)
        codes[hashed_indices] = (
            FIRST_WORD + NAMED_WORDS + 1 + self.hashed.get_indexer(ids[hashed_indices])
        )
        return codes


def sum_by_ngram(parts: Iterable[NgramCounts], order: int) -> NgramCounts:
    """Sum counts by n-gram across ``parts``. Memory scales with the number of distinct n-grams."""

    def aggregate(buffer: list[NgramCounts]) -> NgramCounts:
        ngrams, counts = (np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))
        keys = _NgramKeyEncoder(ngrams).keys(ngrams)
        sort_indices = np.argsort(keys)
        starts = find_run_starts(keys[sort_indices])
        return ngrams.take(sort_indices[starts], axis=1), np.add.reduceat(
            counts[sort_indices], starts
        )

    buffer, num_pending = [(np.empty((order, 0), np.int64), np.empty(0, np.int64))], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part[1])
        if num_pending > _MAX_BUFFERED_ENTRIES:
            buffer, num_pending = [aggregate(buffer)], 0
    return aggregate(buffer)


def count_ngrams(ngrams: np.ndarray) -> NgramCounts:
    """Return the distinct n-grams and their occurrence counts."""
    return sum_by_ngram([(ngrams, np.ones(ngrams.shape[1], np.int64))], len(ngrams))


def sum_by_key(parts: Iterable[Entries]) -> Entries:
    """Sum counts by key across ``parts``. Memory scales with the number of distinct keys."""

    def aggregate(buffer: list[Entries]) -> Entries:
        keys, counts = map(np.concatenate, zip(*buffer))
        sort_indices = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[sort_indices])
        return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)

    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending > _MAX_BUFFERED_ENTRIES:
            buffer, num_pending = [aggregate(buffer)], 0
    return aggregate(buffer or [(np.empty(0, np.int64), np.empty(0, np.int64))])


def counts_of_counts(counts: np.ndarray) -> list[int]:
    """Return the number of n-grams with a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


def estimate_discounts(histogram: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 0, 1, 2 and 3+. Use fixed ones if the data is too sparse."""
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    y = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [k - (k + 1) * y * histogram[k] / histogram[k - 1] for k in (1, 2, 3)]
    return (0, *discounts) if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class OrderCounts:
    """Discounted counts for one n-gram order. Each context must include all of its entries."""

    def __init__(
        self, entries: Entries, discounts: Sequence[float], bits: int = ID_BITS
    ) -> None:
        keys, counts = entries
        self.bits = bits
        entry_discounts = np.array(discounts).take(counts, mode="clip")
        starts = find_run_starts(keys >> bits)
        # Append a sentinel entry for unseen keys and contexts.
        self.keys = np.append(keys, -1)
        self.kept = np.append(counts - entry_discounts, 0)
        self.contexts = np.append(keys[starts] >> bits, -1)
        self.totals = np.append(np.add.reduceat(counts, starts), 1)
        self.freed = np.append(np.add.reduceat(entry_discounts, starts), 1)

    def probability(
        self, keys: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each key's probability, interpolated with its lower-order probability."""
        entry_indices = _find_key_indices(self.keys, keys)
        context_indices = _find_key_indices(self.contexts, keys >> self.bits)
        return (
            self.kept[entry_indices] + self.freed[context_indices] * lower_order_probs
        ) / self.totals[context_indices]


class NgramOrderCounts:
    """Wraps ``OrderCounts`` for n-grams, using keys that are valid only within the current task."""

    def __init__(self, entries: NgramCounts, discounts: Sequence[float]) -> None:
        ngrams, counts = entries
        self.numbering = _NgramKeyEncoder(ngrams)
        keyed_counts = sum_by_key([(self.numbering.keys(ngrams), counts)])
        self.order = OrderCounts(keyed_counts, discounts, self.numbering.bits)

    def probability(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each n-gram's probability, interpolated with its lower-order probability."""
        return self.order.probability(self.numbering.keys(ngrams), lower_order_probs)


class Unigrams:
    """The unigram distribution. Words outside ``named_counts`` contribute only to the totals.

    ``histogram`` is the number of words with a count of 1, 2, 3, 4 and 5+, and ``total`` is the sum
    of all counts. The discounted mass is distributed uniformly over twice the observed vocabulary
    size or ``ID_SPACE_SIZE`` words, whichever is larger.
    """

    def __init__(
        self, named_counts: Entries, histogram: Sequence[int], total: int
    ) -> None:
        self.discounts = np.array(estimate_discounts(histogram[:4]))
        discounted_mass = (
            self.discounts.take(range(1, 6), mode="clip") @ histogram if total else 1
        )
        self.unseen = discounted_mass / max(ID_SPACE_SIZE, 2 * sum(histogram))
        self.total = total or 1
        self.named = self.of_counts(
            np.bincount(*named_counts, minlength=FIRST_WORD).astype(np.int64)
        )

    def of_counts(self, counts: np.ndarray) -> np.ndarray:
        """Convert word counts to smoothed probabilities."""
        return (
            counts - self.discounts.take(counts, mode="clip") + self.unseen
        ) / self.total


class ShardUnigrams:
    """Unigram probabilities for words with compact ids and for the hashed words in one shard.

    ``entries`` stores the count of a hashed word ``w`` under each bigram ``(v, w)`` in the shard,
    and under ``(w, START)`` if ``w`` itself is assigned to this shard.
    """

    def __init__(self, unigrams: Unigrams, entries: NgramCounts) -> None:
        (middle_ids, last_ids), counts = entries
        word_ids, first_indices = np.unique(
            np.where(last_ids == START, middle_ids, last_ids), return_index=True
        )
        self.named = unigrams.named
        self.words = np.append(word_ids, 0)
        self.hashed = unigrams.of_counts(np.append(counts[first_indices], 0))

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's probability. Hashed words missing from the shard count as unseen."""
        probs = self.named.take(ids, mode="clip")
        hashed_indices = np.flatnonzero(ids < 0)
        probs[hashed_indices] = self.hashed[
            _find_key_indices(self.words, ids[hashed_indices])
        ]
        return probs


def _find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def partition_entries(
    keys: np.ndarray, values: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(partition_id, keys, values)`` for each partition, sorted by key."""
    sort_indices = np.argsort(keys)
    downcast_ids = partition_ids[sort_indices].astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    sort_indices = sort_indices[np.argsort(downcast_ids, kind="stable")]
    for indices in np.split(sort_indices, find_run_starts(partition_ids[sort_indices]))[
        1:
    ]:
        yield int(partition_ids[indices[0]]), keys[indices], values[indices]


def pack_ngrams(
    ngrams: np.ndarray, values: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple]:
    """Partition and serialize n-grams, yielding ``(partition_id, packet)`` for each partition."""
    for partition_id, *partition in partition_ngrams(ngrams, values, partition_ids):
        yield partition_id, pack_partition(*partition)


def partition_ngrams(
    ngrams: np.ndarray, values: np.ndarray, partition_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(partition_id, keys, hashed_ids, values)`` for each partition.

    Keys are bit-packed with a placeholder for each hashed id; ``hashed_ids`` holds the actual ids.
    """
    keys = np.zeros(len(values), np.int64)
    for ids in ngrams:
        keys = keys << ID_BITS | np.where(ids < 0, _HASHED_ID_MARKER, ids)
    has_hashed = (ngrams < 0).any(axis=0)
    for partition_id, partition_keys, indices in partition_entries(
        keys, np.arange(len(keys)), partition_ids
    ):
        ids = ngrams.take(indices[has_hashed[indices]], axis=1)
        yield partition_id, partition_keys, ids[ids < 0], values[indices]


def pack_partition(
    keys: np.ndarray, hashed_ids: np.ndarray, values: np.ndarray
) -> bytes:
    """Serialize one partition from ``partition_ngrams`` into a packet."""
    return (
        len(hashed_ids).to_bytes(4, "little")
        + hashed_ids.tobytes()
        + pack_entries(keys, values)
    )


def unpack_ngrams(packet: bytes, order: int) -> NgramCounts:
    """Deserialize the n-grams and values in a packet from ``pack_ngrams`` or ``pack_partition``."""
    hashed_ids = np.frombuffer(
        packet, np.int64, int.from_bytes(packet[:4], "little"), 4
    )
    keys, values = unpack_entries(packet[4 + hashed_ids.nbytes :])
    ngrams = keys >> ID_BITS * np.arange(order)[::-1, None] & ID_SPACE_SIZE - 1
    ngrams[ngrams == _HASHED_ID_MARKER] = hashed_ids
    return ngrams, values


def pack_entries(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize sorted entries in about five bytes each, versus over twenty for a shuffled row.

    An id is delta-encoded when its key prefix matches the previous entry's. Each byte plane is
    compressed as its own block because the high-order bytes are mostly zero.
    """
    columns = []
    for shift in (2 * ID_BITS, ID_BITS, 0):
        ids = keys >> shift & ID_SPACE_SIZE - 1
        prefixes = keys >> shift >> ID_BITS
        ids[1:] -= ids[:-1] * (prefixes[1:] == prefixes[:-1])
        columns.append(ids)
    columns.append(values)
    widths = [int(column.max()).bit_length() // 8 + 1 for column in columns]

    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(keys) * sum(widths)
    )
    blocks = [
        compressor.compress((column >> 8 * byte_index).astype(np.uint8))
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column, width in zip(columns, widths)
        for byte_index in range(width)
    ]
    return b"".join([bytes(widths), *blocks, compressor.flush()])


def unpack_entries(packet: bytes) -> Entries:
    """Deserialize a packet into sorted keys and values. Inverse of ``pack_entries``."""
    widths = packet[:4]
    byte_planes = iter(
        np.frombuffer(zstandard.decompress(packet[4:]), np.uint8).reshape(
            sum(widths), -1
        )
    )
    *delta_columns, values = (
        sum(
            next(byte_planes).astype(np.int64) << 8 * byte_index
            for byte_index in range(width)
        )
        for width in widths
    )
    keys = np.zeros_like(values)
    for deltas in delta_columns:
        starts = find_run_starts(keys)
        ids = np.cumsum(deltas)
        ids -= np.repeat(
            ids[starts] - deltas[starts], np.diff(starts, append=len(keys))
        )
        keys = keys << ID_BITS | ids
    return keys, values
