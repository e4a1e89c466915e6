"""Tests for BPE tokenization, using the ``tokenizers`` library as the reference."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from platerank.llm import bpe
from platerank.llm.bpe import (
    DEFAULT_VOCAB_FILE,
    Vocabulary,
    decode_documents,
    round_trip_documents,
    token_digests,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    read_stored_rows,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCAB_FILE}")


def reference_digests(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        yield doc_id, len(ids), *(
            sha256(payload.encode()).hexdigest() for payload in payloads
        )


def assert_same_encoding(vocabulary, tokenizer, texts):
    batches = pa.table({"text": texts}).to_batches(1000)
    actual = [
        ids
        for _, id_lists in vocabulary.encode_batches(batches)
        for ids in id_lists.to_pylist()
    ]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected, strict=True)
        if ids != encoding.ids
    ] == []


def test_sample_corpus_matches_reference(spark, sample_dir, library):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        token_digests(spark, sample_dir), reference_digests(library, rows)
    )


def test_edge_case_rows_match_reference(spark, vocabulary, library):
    rows = edge_case_rows("It's  naïve<|endoftext|> \x00 日本語\r\n")
    assert_rows_equal(
        round_trip_documents(documents(spark, rows), vocabulary).drop("ids"),
        reference_digests(library, rows),
    )


def test_random_fragments_match_reference(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 50_000)
    rng = random.Random(1)
    fragments = [
        *"   ''\n\t\x1c\x85\xa0\u3000sStdmaé1²!😀\u0301",
        "re",
        "ll",
        "ve",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_same_encoding(vocabulary, library, texts)


def test_tokens_do_not_cross_document_boundaries(vocabulary, library):
    assert_same_encoding(
        vocabulary, library, ["<|endof", "text|>", "it'", "s", "a ", "b", "'l", "l"]
    )


def test_code_point_classification_matches_reference(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "a".join(map(chr, code_points[start : start + 64]))
        for start in range(0, len(code_points), 64)
    ]
    assert_same_encoding(vocabulary, library, texts)


def test_concatenated_tokens_and_long_words_match_reference(vocabulary, library):
    rng = random.Random(2)
    texts = [library.decode(rng.choices(range(50_256), k=4)) for _ in range(10_000)]
    texts = [text.replace(" ", "") for text in texts]
    texts += [char * count for char in "a=0. \n" for count in (*range(1, 70), 100_001)]
    texts.append("".join(rng.choices("abcdefgh", k=20_000)))
    assert_same_encoding(vocabulary, library, texts)


def test_pair_is_compatible_iff_merging_reproduces_it(vocabulary):
    left, right = np.random.default_rng(1).integers(0, 2000, (2, 20_000))
    pieces = vocabulary.pieces.to_pylist()
    words = [pieces[a] + pieces[b] for a, b in zip(left, right)]
    word_indices = np.repeat(np.arange(len(words)), list(map(len, words)))
    merged = vocabulary.table.merge(
        np.frombuffer(b"".join(words), np.uint8), word_indices
    )
    ids_per_word = np.split(merged, np.cumsum(list(map(len, words)))[:-1])
    expected = [
        ids[ids >= 0].tolist() == [a, b] for ids, a, b in zip(ids_per_word, left, right)
    ]
    assert 0 < sum(expected) < len(expected)
    assert vocabulary.table.compatible(left, right).tolist() == expected


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(3)
    rows = [
        (i, rng.choices([*range(300), 50_256, 60_000], k=i % 9)) for i in range(300)
    ]
    df = make_df(
        spark, {"doc_id": "bigint", "ids": "array<int>"}, [*rows, (None, None)]
    )
    expected = [(i, library.decode(ids, skip_special_tokens=False)) for i, ids in rows]
    assert_rows_equal(
        decode_documents(df, vocabulary).drop("ids"), [*expected, (None, "")]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert round_trip_documents(documents(spark, []), vocabulary).isEmpty()


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        Vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
