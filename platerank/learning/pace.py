"""Estimate each place's baseline review rate and detect anomalies (bursts and purges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.history import filter_valid_changes
from platerank.changes.observations import read_snapshot_observations
from platerank.functions.json_text import with_column_once
from platerank.operators.ranking import first_per_key
from platerank.operators.sequence import with_sequence
from platerank.operators.skew import ROWS_PER_TASK, has_hot_key, salted_join
from platerank.scoring.rules import exact_rating_sql
from platerank.scoring.staging import stage_events
from platerank.sources.scratch import materialize
from platerank.sources.tables import read_table

# A burst must exceed the expected gain by this many Poisson standard deviations and by this
# factor. The factor avoids false positives from normal fluctuation at high-volume places.
BURST_DEVIATIONS = 6
BURST_FACTOR = 3

# Occasional deletions are normal. A purge removes at least this count and fraction in one interval.
PURGE_MIN_REVIEWS = 3
PURGE_MIN_FRACTION = 0.02

# Minimum number of deltas needed to establish a place's baseline rate.
MIN_STEPS = 4

_SECONDS_PER_DAY = 86_400
_JOIN_KEYS = ["place_id"]


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional number of days between two timestamps."""
    return f"double(CAST({end} - {start} AS decimal(24, 6))) / {_SECONDS_PER_DAY}"


def compute_review_deltas(observations: DataFrame, split: bool = False) -> DataFrame:
    """Compute the change between each place's consecutive review counts and flag anomalies.

    ``observations`` has one row per ``place_id`` and ``run_ts``, with a ``rating`` and a
    ``review_count``. The baseline is the place's median daily rate, which is robust to bursts.
    ``anomaly`` is 'burst', 'purge' or null. A place's first observation has a null delta. Set
    ``split`` if the data is skewed and one place may have too many rows for a single task.
    """
    columns = ["run_ts", "rating", "review_count"]
    review_counts = observations.filter("review_count IS NOT NULL").select(
        "place_id", *columns
    )
    deltas = with_sequence(
        review_counts, _JOIN_KEYS, ["run_ts"], columns, split=split
    ).selectExpr(
        "* EXCEPT (position, following)",
        "review_count - previous.review_count AS gained",
        f"{days_between_sql('previous.run_ts', 'run_ts')} AS days",
    )
    return (
        _with_median_rate(deltas, split)
        .selectExpr("* EXCEPT (pace)", "greatest(pace, 0) * days AS expected")
        .selectExpr(
            "*",
            "(gained - expected) / sqrt(expected + greatest(days / 7, 1)) AS surprise",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN steps >= {MIN_STEPS} AND surprise >= {BURST_DEVIATIONS}
                      AND gained >= {BURST_FACTOR} * expected THEN 'burst'
                     WHEN -gained >= {PURGE_MIN_REVIEWS}
                      AND -gained >= {PURGE_MIN_FRACTION}D * previous.review_count THEN 'purge'
                END AS anomaly""",
        )
    )


def _with_median_rate(deltas: DataFrame, split: bool) -> DataFrame:
    if not split:
        window = "OVER (PARTITION BY place_id)"
        return deltas.selectExpr(
            "*",
            f"count(gained) {window} AS steps",
            f"median(gained / days) {window} AS pace",
        )
    deltas = materialize(deltas)
    rates = deltas.filter("gained IS NOT NULL").selectExpr(
        *_JOIN_KEYS, "run_ts", "gained / days AS rate"
    )
    ranked = materialize(
        with_sequence(rates, _JOIN_KEYS, ["rate", "run_ts"], ["rate"], split=True)
    )
    counts = rates.groupBy(*_JOIN_KEYS).agg(expr("count(*) AS steps"))
    median_rates = (
        salted_join(ranked, counts, _JOIN_KEYS, spread_by="run_ts")
        .filter("position IN ((steps + 1) div 2, steps div 2 + 1)")
        .groupBy(*_JOIN_KEYS, "steps")
        .agg(expr("avg(rate) AS pace"))
    )
    return salted_join(deltas, median_rates, _JOIN_KEYS, spread_by="run_ts", how="left")


def detect_review_anomalies(
    snapshots: DataFrame, events: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the bursts and purges in snapshots and CDC events, with their rating impact.

    Observations from both sources are used; a snapshot takes precedence over an event with the
    same timestamp. A delta flagged ``lifts_rating`` contributes to the velocity score and can put
    the place on the hot leaderboard.
    """
    new_values = expr("struct(new_rating AS rating, new_review_count AS review_count)")
    staged_events = with_column_once(
        stage_events(filter_valid_changes(events)), "numbers", new_values
    )
    observations = (
        snapshots.selectExpr(
            "place_id", "run_ts", "rating", "review_count", "string(NULL) AS event_id"
        )
        .union(staged_events.select("place_id", "detected_at", "numbers.*", "event_id"))
        .filter("review_count IS NOT NULL")
    )
    deduplicated = first_per_key(
        observations, [*_JOIN_KEYS, "run_ts"], "event_id DESC NULLS FIRST"
    )
    # Snapshots have one row per place and run, so only the CDC log can produce a hot key.
    is_skewed = has_hot_key(filter_valid_changes(events), _JOIN_KEYS, rows_per_task)
    rating_change = (
        f"{exact_rating_sql('rating')} - {exact_rating_sql('previous.rating')}"
    )
    return (
        compute_review_deltas(deduplicated, is_skewed)
        .filter("anomaly IS NOT NULL")
        .selectExpr(
            "place_id",
            "run_ts AS seen_at",
            "previous.run_ts AS previous_seen_at",
            "anomaly",
            "gained AS reviews_gained",
            "expected AS expected_gain",
            "surprise",
            f"double({rating_change}) AS rating_change",
            f"({rating_change} > 0) IS TRUE AS lifts_rating",
        )
    )


@job
def suspicious_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag review bursts and purges that distort a rating and could make a place appear to trend."""
    events = read_table(spark, data_dir, "cdc_events")
    return detect_review_anomalies(read_snapshot_observations(spark, data_dir), events)
