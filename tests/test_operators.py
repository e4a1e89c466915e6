"""Test generic operators against brute-force results, with limits low enough to hit every path."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from platerank.operators.components import connected_components
from platerank.operators.expand import cross_join_entries
from platerank.operators.merge import upsert
from platerank.operators.near_duplicates import find_near_duplicate_pairs
from platerank.operators.patterns import match_patterns
from platerank.operators.ranking import MAX_TOP_ROWS, top_per_group
from platerank.operators.sequence import number_rows, with_sequence
from platerank.operators.set_cover import minimal_cover
from platerank.operators.similar_sets import find_most_similar_sets
from platerank.operators.skew import has_hot_key, salted_join
from tests.support import (
    assert_same_rows,
    make_df,
    group_by_label,
    brute_force_components,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}
SKEWED_ROWS = [
    (key, n)
    for n, key in enumerate(["hot"] * 300 + ["a", "b", "b", "z", "z", "z", None])
]


def jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS)
    lookup_rows = [("hot", 1), ("hot", 2), ("b", 3), ("unused", 4), (None, 5)]
    lookup_df = make_df(spark, {"key": "string", "extra": "int"}, lookup_rows)
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], spread_by="value", how=how, rows_per_task=10
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS)
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(
        skewed_df, key_counts_df, ["key"], spread_by="value", rows_per_task=5
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.selectExpr("spark_partition_id() + 0 * count"))
    )
    assert max(partition_sizes.values()) < len(SKEWED_ROWS) / 2
    assert has_hot_key(skewed_df, ["key"], 299) and not has_hot_key(
        skewed_df, ["key"], 300
    )


def test_top_per_group_rejects_limit_too_large_to_apply_before_shuffle(spark):
    with pytest.raises(ValueError, match="at most"):
        top_per_group(
            make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS),
            ["key"],
            "value",
            MAX_TOP_ROWS + 1,
        )


def test_upsert_overwrites_with_nulls_applies_deletes_and_is_idempotent(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    batch_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", None), ("c", -1), ("A", 4)])
    merged_df = upsert(target_df, batch_df, ["key"], deleted="value <=> -1")
    assert set(collect_sorted_rows(merged_df)) == {("a", None), ("b", 2), ("A", 4)}
    assert collect_sorted_rows(
        upsert(merged_df, batch_df, ["key"], deleted="value <=> -1")
    ) == collect_sorted_rows(merged_df)


def test_number_rows_is_consecutive_across_partitions(spark):
    numbered_df = number_rows(
        make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS), ["-value"], "number"
    )
    assert dict(collect_sorted_rows(numbered_df, "value", "number")) == {
        n: len(SKEWED_ROWS) - n for _, n in SKEWED_ROWS
    }


def test_split_sequence_matches_single_window(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS[:-1]).selectExpr(
        "*", "nullif(value % 2, 0) AS sparse"
    )
    single_window_df, split_df = (
        with_sequence(df, ["key"], ["value"], ["value", "sparse"], split=split)
        for split in (False, True)
    )
    assert collect_sorted_rows(split_df) == collect_sorted_rows(single_window_df)


@pytest.mark.parametrize("max_inline", [0, 10])
def test_cross_join_entries_repeats_rows_in_entry_order(spark, max_inline):
    entries_df = make_df(spark, {"number": "int"}, [(30,), (10,), (20,)])
    joined_df = cross_join_entries(
        make_df(spark, KEY_VALUE_SCHEMA, SKEWED_ROWS[-3:]), entries_df, max_inline
    )
    expected = [
        (*row, 10 * (i + 1), i, 3) for row, i in product(SKEWED_ROWS[-3:], range(3))
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("max_inline", [0, 100])
def test_match_patterns_agrees_with_equivalent_regex(spark, max_inline):
    texts = ["Sushi bar", "sashimi", "100\\", "a\nb", "É", "🌱x", "", None, "sashimi"]
    patterns = [
        "s_shi",
        "SUSHI",
        "%",
        "_",
        "__",
        "\\",
        "a_b",
        "s%r",
        "é",
        "_x",
        ".*",
        "zzzz",
    ]
    patterns += ["s%s%i", "i%s%h", "%%b%", "(", "${env:HOME}"]
    matched_df = match_patterns(
        make_df(spark, {"id": "int", "text": "string"}, enumerate(texts)),
        "text",
        make_df(spark, {"pattern": "string"}, zip(patterns)),
        row_key="id",
        max_inline=max_inline,
    )

    def matches(text, pattern):
        regex = re.escape(pattern.lower()).replace("_", ".").replace("%", ".*")
        return not pattern or (
            text is not None and re.search(regex, text.lower(), re.DOTALL)
        )

    expected = [
        (i, p)
        for i, text in enumerate(texts)
        for p in ["", *patterns]
        if matches(text, p)
    ]
    assert_same_rows(collect_sorted_rows(matched_df, "id", "pattern"), expected)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    texts_df = make_df(
        spark, {"id": "int", "text": "string"}, [(1, "a" * 500), (2, "a" * 500 + "x")]
    )
    patterns_df = make_df(spark, {"pattern": "string"}, [("%_" * 40 + "x",)])
    matched_df = match_patterns(texts_df, "text", patterns_df, row_key="id")
    assert collect_sorted_rows(matched_df.filter("pattern <> ''"), "id") == [(2,)]


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(200)]
    edges += [(f"ray{i}", "hub") for i in range(100)] + [
        ("hub", "hub"),
        ("hub", "ray1"),
    ]
    edges += [tuple(map(str, rng.sample(range(150), 2))) for _ in range(70)]
    edges_df = make_df(spark, {"a": "string", "b": "string"}, edges)
    components_df = connected_components(edges_df, links_per_task)
    nodes = {node for edge in edges for node in edge}
    assert components_df.count() == len(nodes)
    assert group_by_label(components_df.collect()) == brute_force_components(
        nodes, edges
    )


def test_set_cover_is_complete_minimal_and_independent_of_row_order(spark):
    rng = random.Random(2)
    pairs = [
        (f"o{rng.randrange(40)}", item)
        for item in range(80)
        for _ in range(2 + item % 3)
    ]
    pairs += [("forced", 1000), ("forced", 1), *((f"o{i}", 2000) for i in range(40))]
    schema = {"option": "string", "item": "int"}
    cover = collect_sorted_rows(minimal_cover(make_df(spark, schema, pairs)))

    items_by_option = {
        option: {item for o, item in pairs if o == option} for option, _, _ in cover
    }
    coverage_counts = Counter(
        item for covered in items_by_option.values() for item in covered
    )
    assert set(coverage_counts) == {item for _, item in pairs}
    for option, item_count, exclusive_count in cover:
        assert item_count == len(items_by_option[option])
        assert (
            exclusive_count
            == sum(coverage_counts[item] == 1 for item in items_by_option[option])
            > 0
        )
    assert (
        collect_sorted_rows(minimal_cover(make_df(spark, schema, pairs[::-1]))) == cover
    )


@pytest.mark.parametrize("subset_cost", [1, 1000])
def test_most_similar_sets_match_brute_force(spark, subset_cost):
    rng = random.Random(3)
    probabilities = {
        "common": 0.95,
        "usual": 0.6,
        **{f"rare{i}": 0.12 for i in range(12)},
    }
    rows = [
        (
            i,
            rng.choice("aaab"),
            [e for e in probabilities if rng.random() < probabilities[e]],
            rng.randrange(3),
        )
        for i in range(150)
    ]
    rows += [
        (150, "a", [], 1),
        (151, "a", ["unshared"], 1),
        (152, "alone", ["common"], 1),
    ]
    schema = {
        "id": "int",
        "group": "string",
        "elements": "array<string>",
        "merit": "int",
    }

    expected = []
    for set_id, group, elements, _ in rows:
        ranked = sorted(
            (-jaccard(elements, other_elements), -merit, other_id)
            for other_id, other_group, other_elements, merit in rows
            if other_id != set_id
            and other_group == group
            and set(elements) & set(other_elements)
        )
        expected += [
            (set_id, rank, other_id, -s)
            for rank, (s, _, other_id) in enumerate(ranked[:5], 1)
        ]
    similar_df = find_most_similar_sets(make_df(spark, schema, rows), 5, subset_cost)
    assert_same_rows(similar_df.collect(), expected)


@pytest.mark.parametrize("max_bucket_sets", [1, 1000])
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, max_bucket_sets
):
    rng = random.Random(4)
    shared_tokens = [f"shared{i}" for i in range(25)]
    base_sets = [
        shared_tokens + [f"{base_id}.{i}" for i in range(15)] for base_id in range(12)
    ]
    sets = [
        rng.sample(tokens, rng.randint(35, 40))
        for tokens in base_sets
        for _ in range(10)
    ]
    sets += [["tiny"]] * 3 + [[], []]
    sets_df = make_df(spark, {"id": "int", "pieces": "array<string>"}, enumerate(sets))
    actual = collect_sorted_rows(
        find_near_duplicate_pairs(sets_df, 0.85, max_bucket_sets)
    )

    non_empty_sets = [(i, tokens) for i, tokens in enumerate(sets) if tokens]
    pairs = (
        (i, j, jaccard(a, b)) for (i, a), (j, b) in combinations(non_empty_sets, 2)
    )
    expected = {pair for pair in pairs if pair[2] >= 0.85}
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 200
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
