"""Tests for near-duplicate detection against a brute-force all-pairs edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from platerank.llm.alignment import OverlapIndex, within_edit_distance
from platerank.llm.near_duplicates import (
    cluster_documents,
    drop_near_duplicates,
    near_duplicate_classes,
)
from platerank.llm.order_minhash import (
    label_occurrences,
    hash_shingles,
    compute_sketches,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)
from tests.support import brute_force_components


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    row = offsets
    for element in a:
        row = np.r_[row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != element))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        ngrams = (tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingles[doc_id] = np.array(list(map(hash, ngrams)))
    sets = {doc_id: set(sequence.tolist()) for doc_id, sequence in shingles.items()}

    def is_near_duplicate(a, b):
        max_len = max(len(shingles[a]), len(shingles[b]))
        if 5 * len(sets[a] - sets[b]) > max_len or 5 * len(sets[b] - sets[a]) > max_len:
            return False
        return 5 * edit_distance(shingles[a], shingles[b]) <= max_len

    pairs = (
        pair
        for pair in combinations(sets, 2)
        if not sets[pair[0]].isdisjoint(sets[pair[1]])
    )
    for group in brute_force_components(
        sets, [pair for pair in pairs if is_near_duplicate(*pair)]
    ):
        yield from (
            (doc_id, min(group), len(group), doc_id == min(group)) for doc_id in group
        )


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(
            rng.random(), rng.randrange(3)
        ).split()
    return " ".join(words)


def classes(spark, rows, **options):
    result = cluster_documents(documents(spark, rows), **options)
    return result.select("doc_key.doc_id", "class_id", "class_size", "kept")


def test_banded_edit_distance_matches_full_matrix():
    rng = np.random.default_rng(1)
    for _ in range(400):
        a = rng.integers(0, rng.integers(1, 5), rng.integers(1, 150))
        b = np.r_[a[rng.random(len(a)) > rng.random() / 4], rng.integers(0, 3, 2)]
        distance = int(edit_distance(a, b))
        for x, y in ((a, b), (b, a)):
            assert within_edit_distance(x, y, distance) and within_edit_distance(
                x, y, distance + 200
            )
            assert distance == 0 or not within_edit_distance(x, y, distance - 1)


def test_overlap_counts_match_set_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.zipf(1.2, 80)) for _ in range(100)]
    index = OverlapIndex(sets)
    for probe in (0, 57, 99):
        assert list(index.shared_with(probe)) == [
            len({*s} & {*sets[probe]}) for s in sets
        ]


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = np.random.default_rng(3)
    collision_rates = Counter()
    for _ in range(100):
        words, other_words = rng.integers(0, 2**32, (2, 1000), np.uint32)
        variants = {
            "edited": np.r_[words[:800], other_words[:200]],
            "rotated": np.roll(words, 500),
        }
        for name, variant in {**variants, "doubled": np.r_[words, words]}.items():
            matches = compute_sketches(hash_shingles(words)) == compute_sketches(
                hash_shingles(variant)
            )
            collision_rates[name] += matches.mean() / 100
    assert dict(collision_rates) == pytest.approx(
        {"edited": 0.296, "rotated": 0.25, "doubled": 0.125}, abs=0.03
    )
    assert len(set(label_occurrences(hash_shingles(np.zeros(50, np.uint32))))) == 46


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(near_duplicate_classes(spark, sample_dir), brute_force(rows))


@pytest.mark.parametrize("options", [{}, {"crowd": 3, "tile_weight": 4000}])
def test_clusters_chains_and_boilerplate_match_brute_force(
    spark, too_large_to_broadcast, options
):
    rng = random.Random(1)
    texts = [
        edited(random_text("family", 120), rng.randrange(2, 9), rng) for _ in range(150)
    ]
    texts += [
        f"{random_text('notice', 70)} {random_text(i // 2, 10 + i // 3)}"
        for i in range(90)
    ]
    texts.append(random_text("chain", 100))
    for _ in range(20):
        texts.append(edited(texts[-1], 3, rng))
    texts += [
        f"{random_text('x', 50)} {random_text('y', 50)}",
        f"{random_text('y', 50)} {random_text('x', 50)}",
    ]
    texts += ["ha " * count for count in (4, 5, 40, 44, 90)] + [
        "One  two",
        "one two",
        "one three",
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(classes(spark, rows, **options), brute_force(rows))


def test_deduplication_keeps_one_full_row_per_cluster_on_edge_cases(spark):
    rows = edge_case_rows(random_text(1, 40))
    long_text = rows[-1][1]
    df = documents(spark, [*rows, (9006, edited(long_text, 300, random.Random(1)))])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        (9001, None),
        (9004, random_text(1, 40)),
        (9004, random_text("same id", 30)),
        (9005, long_text),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert classes(spark, []).isEmpty()
