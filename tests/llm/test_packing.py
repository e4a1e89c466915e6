"""Tests for sequence packing: best-fit bin packing, storage layout and round trips."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from platerank.llm.bpe import decode_documents
from platerank.llm.packing import (
    SEQUENCE_TOKENS,
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    packed_sequences,
    unpack_documents,
    write_packed,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)

END = 50_256


def decode_packed(packed_df, vocabulary):
    return decode_documents(unpack_documents(packed_df), vocabulary).drop("ids")


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    expected = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in expected if load + size <= capacity), default=0
        )
        if best_fit_load:
            expected.remove(best_fit_load)
        expected.append(best_fit_load + size)
    loads = np.bincount(best_fit_decreasing(sizes, capacity), sizes)
    assert Counter(loads) == Counter(expected)


def test_sample_corpus_packs_losslessly_with_minimal_padding(
    spark, sample_dir, vocabulary, tmp_path
):
    packed_df = packed_sequences(spark, sample_dir, str(tmp_path))
    assert_rows_equal(
        decode_packed(packed_df, vocabulary),
        read_stored_rows(sample_dir, "documents", "doc_id", "text"),
    )

    table = pq.read_table(next(tmp_path.glob("packed_sequences/v*")))
    ids, positions = (
        as_matrix(table[n].combine_chunks()) for n in ("input_ids", "position_ids")
    )
    assert ids.shape == positions.shape == (len(table), SEQUENCE_TOKENS)
    assert table["n_tokens"].to_numpy().sum() > 0.98 * ids.size
    for row, bounds in enumerate(table["cu_seqlens"].to_pylist()):
        assert positions[row, : bounds[-1]].tolist() == [
            i for n in np.diff(bounds) for i in range(n)
        ]
        assert (ids[row, bounds[-1] :] == END).all()


def test_edge_cases_round_trip_and_only_oversized_documents_are_split(
    spark, vocabulary
):
    rows = edge_case_rows("one<|endoftext|>two") + [
        (i, " a" * i) for i in (30, 31, 32, 63, 64)
    ]
    rows += [(i, random_text(i, i % 20)) for i in range(100, 12_000)]
    packed_df = write_packed(
        pack_documents(documents(spark, rows).coalesce(1), vocabulary, 32, 1000)
    )
    assert_rows_equal(
        decode_packed(packed_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert packed_df.select("sequence_id").distinct().count() == packed_df.count()
    segment_counts = Counter(
        doc_id for row in packed_df.select("doc_ids").collect() for doc_id in row[0]
    )
    assert [segment_counts[i] for i in (30, 31, 32, 63, 64)] == [1, 1, 2, 2, 3]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert write_packed(pack_documents(documents(spark, []), vocabulary)).isEmpty()


def test_rejects_sequence_length_that_overflows_dtype(spark, vocabulary):
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), vocabulary, 70_000)
