"""Parallel greedy set cover that produces a small cover with no redundant options."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

# An option is selected if it ranks first for at least this share of its uncovered items. Requiring
# all of them equals sequential greedy, which needs many more iterations if options overlap heavily.
_MIN_VOTE_SHARE = 0.75


def minimal_cover(coverage: DataFrame) -> DataFrame:
    """Select options that together cover every item in the ``(option, item)`` pairs.

    Returns each selected ``option`` with its counts of ``items`` and of ``sole_items``, which no
    other selected option covers. The result is deterministic for a given set of pairs.
    """
    coverage = materialize(coverage.distinct())
    required_options = materialize(_count_unique_items(coverage).select("option"))
    uncovered_df = materialize(_get_uncovered_items(coverage, required_options))
    selected_options = required_options.union(
        _drop_redundant(uncovered_df, _choose_greedily(uncovered_df))
    )
    selected_coverage = materialize(_filter_by_options(coverage, selected_options))
    item_counts = selected_coverage.groupBy("option").agg(expr("count(*) AS items"))
    return item_counts.join(_count_unique_items(selected_coverage), "option")


def _choose_greedily(uncovered_df: DataFrame) -> DataFrame:
    """Select options in rounds, with each uncovered item voting for its largest option."""
    selected_dfs = [uncovered_df.select("option").limit(0)]
    while not uncovered_df.isEmpty():
        winners = materialize(
            _with_option_priority(uncovered_df)
            .groupBy("item")
            .agg(expr("max(merit) AS merit"))
            .groupBy("merit")
            .count()
            .filter(f"count >= {_MIN_VOTE_SHARE} * merit.size")
            .select("merit.option")
        )
        selected_dfs.append(winners)
        uncovered_df = materialize(_get_uncovered_items(uncovered_df, winners))
    return reduce(DataFrame.union, selected_dfs)


def _drop_redundant(coverage: DataFrame, selected_options: DataFrame) -> DataFrame:
    """Drop options whose items are covered by others, retaining at least one option per item."""
    while True:
        selected_coverage = materialize(_filter_by_options(coverage, selected_options))
        required_options = materialize(
            _count_unique_items(selected_coverage).select("option")
        )
        uncovered_df = materialize(
            _get_uncovered_items(selected_coverage, required_options)
        )
        if uncovered_df.isEmpty():
            return required_options
        best_options = (
            _with_option_priority(uncovered_df)
            .groupBy("item")
            .agg(expr("max(merit).option AS option"))
        )
        selected_options = required_options.union(
            best_options.select("option").distinct()
        )


def _with_option_priority(coverage: DataFrame) -> DataFrame:
    # Break ties by hash: in key order, a chain of equal-size options would resolve one per round.
    priority = expr(
        "struct(count(*) AS size, xxhash64(option) AS lot, option) AS merit"
    )
    return salted_join(
        coverage, coverage.groupBy("option").agg(priority), ["option"], spread_by="item"
    )


def _count_unique_items(coverage: DataFrame) -> DataFrame:
    return (
        coverage.groupBy("item")
        .agg(expr("count(*) AS options"), expr("first(option) AS option"))
        .filter("options = 1")
        .groupBy("option")
        .agg(expr("count(*) AS sole_items"))
    )


def _filter_by_options(coverage: DataFrame, options: DataFrame) -> DataFrame:
    return coverage.join(options, "option", "left_semi")


def _get_uncovered_items(coverage: DataFrame, options: DataFrame) -> DataFrame:
    covered_items = _filter_by_options(coverage, options).select("item").distinct()
    return salted_join(
        coverage, covered_items, ["item"], spread_by="option", how="left_anti"
    )
