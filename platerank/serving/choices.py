"""User-facing categories and filters, and the filter combinations that each place matches.

Instead of evaluating every request against every place, each place is exploded into one row per
filter combination it matches. Filtering then becomes an equi-join or a group-by on the filter
columns. In these rows, '' means that a filter is not set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.operators.patterns import match_patterns
from platerank.operators.sequence import number_rows
from platerank.scoring.staging import read_staged_places
from platerank.sources.tables import read_table


@dataclass(frozen=True)
class Category:
    """A ranking category with its eligibility flag, ranking score column and badge text."""

    name: str
    flag: str
    score: str
    badge: str


CATEGORIES = (
    Category("best_overall", "is_best_overall", "rating_score", "Best Overall"),
    Category("hot_right_now", "is_hot_right_now", "velocity_score", "Hot Right Now"),
    Category("hidden_gem", "is_hidden_gem", "hidden_gem_score", "Hidden Gem"),
    Category("new_spot", "is_new_spot", "rating_score", "New Spot"),
)
ANY_CATEGORY = Category("", "true", "rating_score", "")

# Score table columns required to rank by category.
RANKING_COLUMNS = tuple(
    dict.fromkeys(name for c in CATEGORIES for name in (c.flag, c.score))
)

RANKING_ORDER_SQL = "score DESC, place_id"

# Cuisines are matched as substrings of this text, so 'burger' matches hamburger_restaurant.
TYPES_TEXT_SQL = "to_json(all_types)"


def explode_by_category(
    scores: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Return one row per place and ``category`` it qualifies for, with its ranking ``score``."""
    structs_sql = ", ".join(
        f"struct('{c.name}' AS category, {c.score} AS score, {c.flag} AS admitted)"
        for c in categories
    )
    return (
        scores.selectExpr("*", f"inline(array({structs_sql}))")
        .filter("admitted")
        .drop("admitted")
    )


def explode_by_cuisine(places: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Return one row per place and matching ``cuisine``, plus one row per place with ''.

    ``cuisines`` must have a single string column.
    """
    patterns = cuisines.toDF("pattern").filter("pattern <> ''").distinct()
    matched = match_patterns(places, TYPES_TEXT_SQL, patterns, row_key="place_id")
    return matched.withColumnRenamed("pattern", "cuisine")


def explode_by_filters(
    scores: DataFrame, cuisines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per place and matching ``neighborhood``, ``cuisine`` and ``tier`` combination.

    Each place expands to about a dozen rows, so repartition first to balance the tasks.
    """
    projected = scores.selectExpr(
        "place_id",
        *columns,
        "all_types",
        "nullif(lower(neighborhood), '') AS own_label",
        "string(price_level) AS own_tier",
    )
    return (
        explode_by_cuisine(projected.repartition("place_id"), cuisines)
        .selectExpr(
            "* EXCEPT (own_label)", "explode(array('', own_label)) AS neighborhood"
        )
        .selectExpr("* EXCEPT (own_tier)", "explode(array('', own_tier)) AS tier")
        .filter("neighborhood IS NOT NULL AND tier IS NOT NULL")
    )


def neighborhood_list(places: DataFrame) -> DataFrame:
    """Return the distinct neighborhoods with their ``sort_order`` (ascending, nulls last)."""
    neighborhoods = places.select("neighborhood").distinct()
    numbered = number_rows(
        neighborhoods, ["neighborhood IS NULL", "neighborhood"], "sort_order"
    )
    return numbered.select("sort_order", "neighborhood")


@job
def list_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the neighborhoods that have a scored place, for a filter menu."""
    return neighborhood_list(read_staged_places(spark, data_dir))


@job
def cuisine_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each cuisine term to the rated places it matches."""
    places = read_staged_places(spark, data_dir).select("place_id", "all_types")
    matched = explode_by_cuisine(places, read_table(spark, data_dir, "cuisine_terms"))
    return matched.filter("cuisine <> ''").selectExpr("cuisine AS term", "place_id")
