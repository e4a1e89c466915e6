"""Recommend the top places for a single request or a batch of requests."""

from __future__ import annotations

import re
import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit, lower

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.operators.patterns import (
    MAX_INLINE_PATTERNS,
    match_scoped_patterns,
    with_pattern_hits,
)
from platerank.operators.ranking import MAX_TOP_ROWS, top_per_group
from platerank.operators.sequence import number_rows, with_sequence
from platerank.operators.skew import salted_join
from platerank.scoring.scores import compute_scores
from platerank.serving.choices import (
    ANY_CATEGORY,
    RANKING_ORDER_SQL,
    CATEGORIES,
    RANKING_COLUMNS,
    TYPES_TEXT_SQL,
    Category,
    explode_by_category,
    explode_by_filters,
)
from platerank.serving.requests import (
    DEFAULT_LIMIT,
    FILTERS,
    INTEGER_PATTERN,
    get_valid_requests,
    read_requests,
    rejected_requests,
)
from platerank.sources.schemas import SCORES_AND_FLAGS
from platerank.sources.scratch import materialize
from platerank.sources.store import publish

# The columns returned for each recommended place.
RECORD_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "review_count",
    "price_level",
    "neighborhood",
    "address",
    "website",
    "photo_url",
    "all_types",
    "hours",
    *SCORES_AND_FLAGS,
    "first_seen_at",
)

# Requests with equal values in these columns are the same query and share one result.
QUERY_KEY = [*FILTERS, "row_limit"]

# Up to this many queries, 8-byte hashes of their filters are broadcast to prefilter candidates.
_MAX_BROADCAST_QUESTIONS = 1_000_000

_REQUESTS_PER_TASK = 10_000

_SCOPE_COLUMNS = [name for name in FILTERS if name != "cuisine"]


def get_category(name: str | None) -> Category:
    """Look up a category by exact name, defaulting to all places ranked by rating."""
    return next(
        (category for category in CATEGORIES if category.name == name), ANY_CATEGORY
    )


def filter_places(
    scores: DataFrame,
    category: str | None = None,
    neighborhood: str | None = None,
    cuisine: str | None = None,
    price: str | int | None = None,
) -> DataFrame:
    """Return the scored places that match all given filters. Text filters are case-insensitive."""
    places = scores.filter(get_category(category).flag)
    if neighborhood:
        places = places.filter(lower("neighborhood") == lower(lit(neighborhood)))
    if cuisine:
        with_hits = with_pattern_hits(places, TYPES_TEXT_SQL, [cuisine])
        places = with_hits.filter("hits[0] IS NOT NULL").drop("hits")
    if price not in (None, ""):
        if not re.fullmatch(INTEGER_PATTERN, str(price)):
            raise ValueError(f"price must be an integer, got {price!r}")
        places = places.filter(col("price_level") == lit(str(price)).try_cast("int"))
    return places


def recommend(
    scores: DataFrame,
    category: str | None = None,
    neighborhood: str | None = None,
    cuisine: str | None = None,
    price: str | int | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top ``limit`` matching places by descending score, breaking ties by id."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    places = filter_places(scores, category, neighborhood, cuisine, price).select(
        *RECORD_COLUMNS
    )
    score_column = get_category(category).score
    if limit <= MAX_TOP_ROWS:
        return places.orderBy(desc(score_column), "place_id").limit(limit)
    # A plain limit would preallocate memory for all its rows and collect them in a single task.
    ranked = number_rows(
        places, [f"{score_column} IS NULL", f"-{score_column}", "place_id"], "rank"
    )
    return (
        ranked.filter(f"rank <= {min(limit, sys.maxsize)}").orderBy("rank").drop("rank")
    )


def get_candidates(
    scores: DataFrame, queries: DataFrame, depth: int | None
) -> DataFrame:
    """Return candidate places and their ``score`` for each filter combination in ``queries``.

    Each combination gets at least its top ``depth`` places, or all of them if ``depth`` is None.
    A small set of cuisine patterns is evaluated inline during the scan. In a large set, each
    pattern is matched only within the category, neighborhood and tier it was requested with, and
    only against the top places for each distinct list of types.
    """
    categories = (ANY_CATEGORY, *CATEGORIES)
    query_count, pattern_count = queries.selectExpr(
        "count(*)", "count(DISTINCT cuisine)"
    ).first()

    def prefilter(df: DataFrame, keys: list[str]) -> DataFrame:
        if query_count > _MAX_BROADCAST_QUESTIONS:
            return df
        hash_sql = f"xxhash64({', '.join(keys)}) AS code"
        query_hashes = broadcast(queries.selectExpr(hash_sql))
        return (
            df.selectExpr("*", hash_sql)
            .join(query_hashes, "code", "left_semi")
            .drop("code")
        )

    if pattern_count <= MAX_INLINE_PATTERNS:
        exploded = explode_by_filters(
            scores, queries.select("cuisine"), RANKING_COLUMNS
        )
        candidates = prefilter(explode_by_category(exploded, categories), FILTERS)
    else:
        exploded = explode_by_filters(
            scores, queries.select("cuisine").limit(0), RANKING_COLUMNS
        )
        scoped_places = prefilter(
            explode_by_category(exploded, categories), _SCOPE_COLUMNS
        ).selectExpr(*_SCOPE_COLUMNS, "place_id", "score", f"{TYPES_TEXT_SQL} AS types")
        if depth:
            scoped_places = top_per_group(
                scoped_places, [*_SCOPE_COLUMNS, "types"], RANKING_ORDER_SQL, depth
            )
        patterns = queries.selectExpr(*_SCOPE_COLUMNS, "cuisine AS pattern").distinct()
        matched = match_scoped_patterns(
            scoped_places, "types", patterns, _SCOPE_COLUMNS, row_key="place_id"
        )
        candidates = matched.withColumnRenamed("pattern", "cuisine")
    return candidates.select(*FILTERS, "place_id", "score")


def answer_queries(
    accepted: DataFrame, scores: DataFrame, page: int = MAX_TOP_ROWS
) -> DataFrame:
    """Return one row per distinct query and place, with its ``rank`` and ``requests`` count.

    Each filter combination is ranked once, no matter how often it is requested. The first ``page``
    ranks use a top-k cutoff before the shuffle. Later pages are computed only where requested.
    """
    queries = materialize(
        accepted.filter("row_limit > 0")
        .groupBy(*QUERY_KEY)
        .agg(expr("count(*) AS requests"))
    )
    max_limit = queries.selectExpr("coalesce(max(row_limit), 1)").first()[0]
    candidates = get_candidates(scores, queries, min(max_limit, page))
    results = top_per_group(
        candidates, FILTERS, RANKING_ORDER_SQL, min(max_limit, page)
    ).join(queries, FILTERS)
    if max_limit > page:
        multipage_queries = queries.filter(f"row_limit > {page}")
        results = results.unionByName(
            _rank_remaining_pages(
                multipage_queries, get_candidates(scores, multipage_queries, None), page
            )
        )
    return results.filter("rank <= row_limit").select(
        *QUERY_KEY, "requests", "rank", "place_id"
    )


def _rank_remaining_pages(
    queries: DataFrame, candidates: DataFrame, page: int
) -> DataFrame:
    """Rank all candidates across tasks, and join each query to the later pages within its limit."""
    distinct_filters = queries.select(*FILTERS).distinct()
    matched = salted_join(
        candidates, distinct_filters, FILTERS, spread_by="place_id", how="left_semi"
    )
    ranked = materialize(
        with_sequence(matched, FILTERS, ["-score", "place_id"], ["score"], split=True)
        .filter(f"position > {page}")
        .selectExpr(
            *candidates.columns, "position", f"(position - 1) div {page} AS page"
        )
    )
    last_pages = ranked.groupBy(*FILTERS).agg(expr("max(page) AS last_page"))
    query_pages = queries.join(last_pages, FILTERS).selectExpr(
        *queries.columns,
        f"explode(sequence(1, least(last_page, (row_limit - 1) div {page}))) AS page",
    )
    return ranked.join(query_pages, [*FILTERS, "page"]).selectExpr(
        "* EXCEPT (page, position)", "try_cast(position AS int) AS rank"
    )


def answer_requests(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per valid request and recommended place, with the place's record.

    Records are joined before query results fan out to their requests, so the large output is
    never shuffled. ``scores`` is read twice and should be materialized.
    """
    valid_requests = materialize(
        get_valid_requests(requests).select("request_id", *QUERY_KEY)
    )
    records = scores.selectExpr(
        "place_id", f"struct({', '.join(RECORD_COLUMNS)}) AS record"
    )
    results = answer_queries(valid_requests, scores).join(records, "place_id")
    return salted_join(
        valid_requests,
        results,
        QUERY_KEY,
        spread_by="request_id",
        rows_per_task=_REQUESTS_PER_TASK,
    ).select("request_id", "rank", "record.*")


@job
def recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return the top places for every logged request, and publish the rejected requests."""
    requests = read_requests(spark, data_dir)
    publish(rejected_requests(requests), out_dir, "rejected_requests")
    return answer_requests(requests, materialize(compute_scores(spark, data_dir, now)))
