"""Exact top-k neighbors by Jaccard similarity, without an all-pairs comparison within each group.

Each set is sorted by ascending element frequency. The intersection of two sets then lies in their
suffixes (``tail``) starting at the first shared element (``head``), so sets with the same suffix
and size are interchangeable from there on. Only distinct suffixes with the same head are compared,
and each keeps only its top few sets. A rare element starts few suffixes because few sets contain
it; a frequent one starts few because only more frequent elements can follow it. The cost therefore
scales with the diversity of a group's sets rather than with its row count.

When many suffixes share a head, the short ones skip pairwise comparison. Each is indexed by its
subsets instead, and the smallest sets under a subset are the best matches. The cost per suffix is
the lesser of its subset count and the number of suffixes with the same head, so it stays bounded
as the group grows.

Comparing suffixes that start after the first shared element underestimates the similarity. This is
safe: any candidate that outranks a set on the underestimate also outranks it on true similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from platerank.operators.ranking import top_per_group
from platerank.operators.skew import has_hot_key, salted_join
from platerank.sources.scratch import materialize

# Number of most frequent elements to order by frequency; the rest sort before them, by hash. Any
# fixed order gives the same result.
_RANKED_ELEMENTS = 500

_SUFFIXES_PER_TASK = 1000

# Approximate cost of indexing a suffix under one subset, measured in pairwise comparisons.
SUBSET_COST = 16
_MAX_ENUMERATED_SUFFIX_LENGTH = 16

# Identifies a suffix and set size within a group. The numeric column is first for faster sorting.
_SUFFIX_KEY = ("tail_id", "group")
_HEAD_KEY = ("head", "group")

_NEGATED_SIMILARITY_SQL = "-shared / (size + other_size - shared)"


def find_most_similar_sets(
    sets_df: DataFrame, k: int, subset_cost: int = SUBSET_COST
) -> DataFrame:
    """Return each set's ``k`` most similar other sets in its group, excluding disjoint sets.

    ``sets_df`` has ``id``, ``group``, ``elements`` (distinct, not null) and a numeric ``merit``.
    Ties are broken by higher merit, then lower id. Returns ``id``, ``rank``, ``other_id`` and
    ``similarity``. Elements and suffixes are compared by 64-bit hashes.
    """
    suffixes_df = (
        materialize(_encode_by_frequency(sets_df))
        .selectExpr("*", "size(codes) AS size", "posexplode(codes) AS (start, head)")
        .selectExpr(
            "id",
            "group",
            "merit",
            "size",
            "head",
            "slice(codes, start + 1, size) AS tail",
        )
        .selectExpr("*", "xxhash64(group, tail, size) AS tail_id")
    )
    # Fetch one extra candidate, since each set also matches itself.
    top_candidates_df = _top_candidates_per_suffix(suffixes_df, k + 1, subset_cost)
    candidates_df = (
        salted_join(
            suffixes_df.select("id", *_SUFFIX_KEY),
            top_candidates_df,
            _SUFFIX_KEY,
            spread_by="id",
        )
        .groupBy("id")
        .agg(expr("sort_array(flatten(collect_list(offers))) AS offers"))
    )
    top_ids_sql = f"slice(array_remove(array_distinct(offers.other_id), id), 1, {k})"
    return candidates_df.selectExpr(
        "*", f"posexplode({top_ids_sql}) AS (index, other_id)"
    ).selectExpr(
        "id",
        "index + 1 AS rank",
        "other_id",
        "-offers[array_position(offers.other_id, other_id) - 1].minus_similarity AS similarity",
    )


def _encode_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Encode each set's elements as hashed ``codes``, sorted by ascending frequency."""
    most_frequent = (
        sets_df.selectExpr("explode(elements) AS element")
        .groupBy(expr("xxhash64(element) AS code"))
        .count()
        .orderBy(desc("count"), "code")
        .take(_RANKED_ELEMENTS)
    )
    ranking_sql = f"CAST(array({', '.join(str(row.code) for row in most_frequent[::-1])}) AS array<bigint>)"
    sort_key_sql = (
        f"struct(array_position({ranking_sql}, xxhash64(e)), xxhash64(e) AS code)"
    )
    return sets_df.repartition("id").selectExpr(
        "id",
        "group",
        "merit",
        f"sort_array(transform(elements, e -> {sort_key_sql})).code AS codes",
    )


def _top_candidates_per_suffix(
    suffixes_df: DataFrame, k: int, subset_cost: int
) -> DataFrame:
    """Return the top ``k`` candidates per distinct suffix, as structs that sort best first."""
    distinct_df = materialize(
        top_per_group(suffixes_df, _SUFFIX_KEY, "merit DESC, id", k)
        .groupBy(*_SUFFIX_KEY, "head", "tail", "size")
        .agg(
            expr("collect_list(struct(-merit AS minus_merit, id AS other_id)) AS best")
        )
    )
    if has_hot_key(distinct_df, _HEAD_KEY, 16 * subset_cost):
        head_counts_df = distinct_df.groupBy(*_HEAD_KEY).count()
        counted_df = materialize(
            salted_join(distinct_df, head_counts_df, _HEAD_KEY, spread_by="tail_id")
        )
        is_short = f"size(tail) <= least({_MAX_ENUMERATED_SUFFIX_LENGTH}, 1 + log2(count / {subset_cost}))"
        short_df = counted_df.filter(is_short)
        long_df = counted_df.filter(f"NOT {is_short}")
        pairwise_df = _candidates_by_comparison(long_df, counted_df).union(
            _candidates_by_comparison(short_df, long_df)
        )
        candidates_df = pairwise_df.union(_candidates_by_subset(short_df, k))
    else:
        candidates_df = _candidates_by_comparison(distinct_df, distinct_df)
    order_by = "minus_similarity, minus_merit, other_id"
    return (
        top_per_group(candidates_df, _SUFFIX_KEY, order_by, k)
        .groupBy(*_SUFFIX_KEY)
        .agg(expr(f"collect_list(struct({order_by})) AS offers"))
    )


def _candidates_by_comparison(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Generate candidates for each ``left_df`` suffix from ``right_df`` suffixes with its head."""
    pairs_df = salted_join(
        left_df.drop("best"),
        right_df.selectExpr(
            *_HEAD_KEY, "tail AS other_tail", "size AS other_size", "best"
        ),
        _HEAD_KEY,
        spread_by="tail_id",
        rows_per_task=_SUFFIXES_PER_TASK,
        fan_out=True,
    )
    return (
        pairs_df.selectExpr("*", "size(array_intersect(tail, other_tail)) AS shared")
        .selectExpr(
            *_SUFFIX_KEY, f"{_NEGATED_SIMILARITY_SQL} AS minus_similarity", "best"
        )
        .selectExpr(*_SUFFIX_KEY, "minus_similarity", "inline(best)")
    )


def _candidates_by_subset(suffixes_df: DataFrame, k: int) -> DataFrame:
    """Generate candidates for each suffix from the top ``k`` sets per subset containing its head."""
    subsets_df = materialize(
        suffixes_df.repartition("tail_id")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(tail)), 2)) AS choice")
        .selectExpr(
            *_SUFFIX_KEY,
            "size",
            "best",
            "bit_count(choice) AS shared",
            "xxhash64(group, filter(tail, (code, i) -> getbit(choice, i) = 1)) AS subset",
        )
    )
    candidates_df = subsets_df.selectExpr(
        "subset", "size AS other_size", "inline(best)"
    )
    top_candidates_df = top_per_group(
        candidates_df, ["subset"], "other_size, minus_merit, other_id", k
    )
    return (
        salted_join(
            subsets_df.drop("best"), top_candidates_df, ["subset"], spread_by="tail_id"
        )
        .groupBy(*_SUFFIX_KEY, "minus_merit", "other_id")
        .agg(expr(f"min({_NEGATED_SIMILARITY_SQL}) AS minus_similarity"))
        .select(*_SUFFIX_KEY, "minus_similarity", "minus_merit", "other_id")
    )
