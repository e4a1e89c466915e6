"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from platerank.llm.decontamination import (
    benchmark_overlap,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)
from tests.support import assert_matches_sql, make_df

ITEMS = {"item_id": "bigint", "text": "string"}
JOIN_STRATEGY_OPTIONS = [{}, {"broadcast_bytes": -1}]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def build_report(spark, rows, items, **options):
    docs_df = documents(spark, rows)
    findings = find_contamination(docs_df, make_df(spark, ITEMS, items), **options)
    return build_contamination_report(docs_df, findings)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        brute_force(rows, read_stored_rows(sample_dir, "benchmark", *ITEMS))
    )
    assert any(row[-1] for row in expected)
    result = benchmark_overlap(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert_matches_sql(result, sample_dir, "benchmark_overlap")


@pytest.mark.parametrize("options", JOIN_STRATEGY_OPTIONS)
def test_edge_cases_and_short_items_match_brute_force(spark, options):
    passage = random_text(1, 14)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (None, "no name"),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "Élan"), (4, "two_Words"), (5, "a b c d")]
    texts = [
        "élan",
        "ÉLAN!",
        "TWO, words",
        "two",
        "a b c",
        "b c d",
        "a b c d a b c d",
        "no name",
    ]
    rows = [
        *enumerate(texts),
        (20, " ".join(passage.split()[:9])),
        *edge_case_rows(passage.upper()),
    ]
    assert_rows_equal(
        build_report(spark, rows, items, **options), brute_force(rows, items)
    )


@pytest.mark.parametrize("options", JOIN_STRATEGY_OPTIONS)
def test_small_vocabulary_texts_match_brute_force(
    spark, too_large_to_broadcast, options
):
    rng = random.Random(1)
    items = [
        (i, random_text(-i, rng.randrange(6, 16), vocabulary=3)) for i in range(1, 40)
    ]
    rows = [
        (i, random_text(f"text {i}", rng.randrange(80), vocabulary=3))
        for i in range(300)
    ]
    assert_rows_equal(
        build_report(spark, rows, items, **options), brute_force(rows, items)
    )


def test_large_benchmark_scans_corpus_twice(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, [(i, random_text(i, 40)) for i in range(50)]).select(
        "doc_id", "text"
    )
    benchmark_df = make_df(
        spark, ITEMS, [(i, random_text(i, 20)) for i in range(40, 400)]
    )
    findings = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, 10, 1000
    )
    assert_rows_equal(
        findings.select("doc_key.doc_id", "n_hit"), [(i, 20) for i in range(40, 50)]
    )
    assert rows_scanned.value == 2 * 50


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    passage = random_text(1, 12)
    docs_df = documents(spark, edge_case_rows(passage))
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS, [(1, passage)]))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [row for row in docs_df.collect() if passage not in (row.text or "")]
    )


@pytest.mark.parametrize("options", JOIN_STRATEGY_OPTIONS)
def test_handles_empty_corpus_or_benchmark(spark, options):
    assert build_report(spark, [], [(1, "a b")], **options).isEmpty()
    assert_rows_equal(
        build_report(spark, [(1, "a b")], [], **options), brute_force([(1, "a b")], [])
    )
