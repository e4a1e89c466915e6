"""Byte-level BPE encoding and decoding of documents. Neither step requires a shuffle."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from platerank.llm.batches import Batches, from_bytes, slice_batches, to_bytes
from platerank.llm.merge_table import MergeTable
from platerank.llm.tables import select_id_and_text, read_corpus
from platerank.llm.word_splitting import character_classes, find_word_bounds

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

# Each task caches the words it has encoded and resets the cache once it exceeds this size.
_MEMORY_BYTES = 32 << 20

_DECODED_SCHEMA = "doc_id bigint, ids array<int>, text string"
_DECODED_COLUMNS = ["doc_id", "ids", "text"]


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Executors do not need access
    to the file. Its truncation and padding settings are ignored.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCAB_FILE}"
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not byte-level BPE without normalizer or prefix space."
            )

        token_to_id = config["model"]["vocab"]
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        id_to_piece = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        id_to_piece |= {token_id: piece for piece, token_id in self.specials.items()}
        pieces = [
            id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 1)
        ]
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )

        self.pieces = pa.array(pieces, pa.large_binary())
        self.table = MergeTable(
            pieces, [(token_to_id[left], token_to_id[right]) for left, right in merges]
        )
        self.classes = character_classes()

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield slices of the batches, each paired with the token ids of its ``text`` column."""
        initial_cache = (
            pa.array(list(self.specials), pa.large_binary()),
            pa.array(
                [[token_id] for token_id in self.specials.values()],
                pa.list_(pa.int32()),
            ),
        )
        cached_words, cached_ids = initial_cache
        for batch in slice_batches(batches):
            if cached_words.nbytes + cached_ids.nbytes > _MEMORY_BYTES:
                cached_words, cached_ids = initial_cache
            data, text_offsets = to_bytes(batch["text"])
            word_offsets = find_word_bounds(
                data, text_offsets, self.classes, list(self.specials)
            )
            dict_array = pa.concat_arrays(
                [cached_words, from_bytes(data, word_offsets)]
            ).dictionary_encode()
            word_indices = dict_array.indices[len(cached_words) :]

            ids, id_offsets = self.table.encode(
                *to_bytes(dict_array.dictionary[len(cached_words) :])
            )
            cached_words = dict_array.dictionary
            cached_ids = pa.concat_arrays(
                [cached_ids, pa.ListArray.from_arrays(id_offsets, ids)]
            )

            ids_by_word = cached_ids.take(word_indices)
            text_id_offsets = ids_by_word.offsets.take(
                np.searchsorted(word_offsets, text_offsets)
            )
            yield batch, pa.ListArray.from_arrays(text_id_offsets, ids_by_word.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.pieces))
        )
        data, piece_offsets = to_bytes(
            self.pieces.take(pc.if_else(is_valid, flat_ids, None))
        )
        list_offsets = ids.offsets.to_numpy()
        raw_texts = from_bytes(data, piece_offsets[list_offsets - list_offsets[0]])
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary file's placeholder code points to their non-printable Latin-1 bytes."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {256 + i: byte for i, byte in enumerate(non_printable)}


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, with ids matching the ``tokenizers`` library.

    Special tokens are not added, but any that appear literally in a text map to their ids. Null and
    empty texts produce no ids, and long texts and words are not truncated. Rows are encoded
    independently, so null document ids, duplicate rows and extra columns do not affect encoding.
    """

    def encode(batches: Batches) -> Batches:
        for batch, ids in vocabulary.encode_batches(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(documents).mapInArrow(
        encode, "doc_id bigint, ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, ids, text)`` per row, keeping special tokens. Null ``ids`` become empty."""

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column("text", vocabulary.decode(batch["ids"]))

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) doc_id", "nvl(CAST(ids AS array<int>), array()) ids"
    )
    return ids_df.mapInArrow(decode, _DECODED_SCHEMA)


def round_trip_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's token count, SHA-256 digests of its ids and decoded text, and the ids."""

    # Encode and decode in one Python worker. Chaining them would need two workers per core.
    def encode_and_decode(batches: Batches) -> Batches:
        for batch, ids in vocabulary.encode_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], ids, vocabulary.decode(ids)], _DECODED_COLUMNS
            )

    decoded_df = select_id_and_text(documents).mapInArrow(
        encode_and_decode, _DECODED_SCHEMA
    )
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    return round_trip_documents(read_corpus(spark, data_dir), Vocabulary()).drop("ids")
