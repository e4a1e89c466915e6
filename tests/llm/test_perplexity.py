"""Tests for the sharded Kneser-Ney language model against a reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from platerank.llm import kneser_ney as kn
from platerank.llm import perplexity
from platerank.llm.perplexity import (
    apply_thresholds,
    perplexity_verdicts,
    score_documents,
    train_model,
    filter_trusted_documents,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    read_stored_rows,
)
from tests.support import make_df


def trigrams(text):
    words = (text or "").lower().split()
    padded = ["<s>", "<s>", *words, "</s>"]
    return list(zip(padded, padded[1:], padded[2:])) if words else []


class ReferenceModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.counts = {}
        self.contexts = defaultdict(lambda: [0, 0])
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.contexts[ngram[:-1]][0] += count
                self.contexts[ngram[:-1]][1] += self.discounts[order][min(count, 3)]
            self.counts |= counts
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / kn.ID_SPACE_SIZE
        count, (total, backoff_mass) = self.counts.get(ngram, 0), self.contexts.get(
            ngram[:-1], (1, 1)
        )
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / total

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in trigrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def zipf_text(rng):
    return " ".join(
        f"w{int(rng.paretovariate(0.35))}" for _ in range(rng.randrange(1, 90))
    )


def with_language(spark, rows):
    return documents(spark, rows).withColumn("lang", lit(None).cast("string"))


def test_pack_entries_round_trips():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5000):
        ids = np.minimum(rng.zipf(1.1, (3, size)) - 1, kn.ID_SPACE_SIZE - 1)
        keys = np.sort((ids[0] * kn.ID_SPACE_SIZE + ids[1]) * kn.ID_SPACE_SIZE + ids[2])
        values = rng.integers(0, 2**40, size)
        assert np.array_equal(
            kn.unpack_entries(kn.pack_entries(keys, values)), (keys, values)
        )


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    entries = np.array([7 * kn.ID_SPACE_SIZE + 3, 7 * kn.ID_SPACE_SIZE + 9]), np.array(
        [1, 5]
    )
    order_counts = kn.OrderCounts(entries, kn.estimate_discounts([100, 40, 20, 10]))
    for context in (7, 8):
        keys = context * kn.ID_SPACE_SIZE + np.arange(kn.ID_SPACE_SIZE)
        assert order_counts.probability(
            keys, 1 / kn.ID_SPACE_SIZE
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("tokens_per_shard", [1000, 10**9])
def test_edge_case_scores_match_reference_for_any_shard_size(
    spark, monkeypatch, tokens_per_shard
):
    monkeypatch.setattr(perplexity, "REQUESTS_PER_LANE", tokens_per_shard // 10)
    rng = random.Random(1)
    train_texts = [None, "", *(zipf_text(rng) for _ in range(600))]
    rows = [(i, zipf_text(rng)) for i in range(200)] + edge_case_rows(
        train_texts[5].upper()
    )
    model = train_model(
        documents(spark, list(enumerate(train_texts))), tokens_per_shard
    )
    reference = ReferenceModel(train_texts)
    assert list(model.trigram_discounts) == pytest.approx(reference.discounts[3])

    scores_df = score_documents(with_language(spark, rows), model, waves=2)
    actual = sorted(
        (row.doc_id or 0, row.perplexity or 0) for row in scores_df.collect()
    )
    expected = sorted(
        (doc_id or 0, reference.perplexity(text) or 0) for doc_id, text in rows
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def test_words_outside_broadcast_lexicon_are_counted_separately(spark, monkeypatch):
    monkeypatch.setattr(kn, "NAMED_WORDS", 20)
    rng = random.Random(2)
    train_texts = [zipf_text(rng) for _ in range(1500)]
    texts = [*train_texts[:50], *(zipf_text(rng) for _ in range(200))]
    model = train_model(
        documents(spark, list(enumerate(train_texts))), tokens_per_shard=10_000
    )
    assert len(model.lexicon.words) == 20

    scores_df = score_documents(
        with_language(spark, list(enumerate(texts))), model, waves=1
    )
    actual = [row.perplexity for row in sorted(scores_df.collect())]
    assert actual == pytest.approx(
        list(map(ReferenceModel(train_texts).perplexity, texts)), rel=1e-6
    )


def test_lexicon_is_serialized_once_across_training_and_scoring(spark, monkeypatch):
    serialized_sizes = []

    def getstate_spy(lexicon):
        serialized_sizes.append(len(lexicon.words))
        return vars(lexicon)

    monkeypatch.setattr(kn.Lexicon, "__getstate__", getstate_spy, raising=False)
    monkeypatch.setattr(kn, "NAMED_WORDS", 2)
    df = with_language(spark, [(1, "a b c d"), (2, "b c e")]).coalesce(1)
    scores_df = score_documents(df, train_model(df), waves=2)
    assert scores_df.filter("perplexity > 1").count() == 2
    assert serialized_sizes == [2]


def test_single_task_handles_vocabulary_larger_than_id_space():
    ngrams = -1 - np.arange(3 * kn.ID_SPACE_SIZE // 2).reshape(3, -1)
    ngram_counts = kn.count_ngrams(np.hstack([ngrams, ngrams[:, :1]]))
    [(_, payload)] = kn.pack_ngrams(*ngram_counts, np.zeros_like(ngrams[0]))
    order_counts = kn.NgramOrderCounts(kn.unpack_ngrams(payload, 3), (0, 0.5, 0.5, 0.5))
    queries = ngrams[:, :4].copy()
    queries[2, 2], queries[1, 3] = ngrams[2, 0], ngrams[1, 0]
    assert order_counts.probability(queries, 0.1) == pytest.approx(
        [0.775, 0.55, 0.05, 0.1]
    )


def test_thresholds_are_per_language_and_inclusive(spark, too_large_to_broadcast):
    rows = [(i, "en", 10.0 + i, i < 8) for i in range(10)] + [(1, "en", None, False)]
    rows += [(i, None, 1000.0 * (i + 1), i < 4) for i in range(5)] + [
        (7, "de", 55.0, True)
    ] * 9
    rows.append((1, "fr", None, False))
    schema = {"doc_id": "bigint", "lang": "string", "perplexity": "double"}
    result = apply_thresholds(make_df(spark, schema, rows), 0.8)
    assert_rows_equal(result.drop("max_perplexity"), rows)


def test_trusted_documents_require_all_labels_high_quality_and_non_toxic(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (None, 1, 0),
    ]
    schema = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
    df = documents(spark, [(doc_id, "a") for doc_id in (None, 1, 2, 3, 4, 5)])
    assert_rows_equal(
        filter_trusted_documents(df, make_df(spark, schema, labels)), [(1, "a")]
    )


def test_drops_low_quality_and_keeps_held_out_text_in_sample_corpus(spark, sample_dir):
    kept_by_id = dict(
        perplexity_verdicts(spark, sample_dir).select("doc_id", "kept").collect()
    )
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    low_quality_kept = [
        kept_by_id[doc_id] for doc_id, quality, _ in labels if not quality
    ]
    held_out_kept = [
        kept_by_id[doc_id] for doc_id, quality, toxic in labels if quality and toxic
    ]
    assert np.mean(low_quality_kept) < 0.5 and np.mean(held_out_kept) > 0.9


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_model(documents(spark, []))
    assert apply_thresholds(
        score_documents(with_language(spark, []), model, waves=1)
    ).isEmpty()
    scores_df = score_documents(with_language(spark, [(1, "a b")]), model, waves=1)
    assert scores_df.first().perplexity == pytest.approx(kn.ID_SPACE_SIZE)
