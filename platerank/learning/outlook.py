"""Four-week forecasts of review counts and of the probability of a rating increase.

Both models are trained only on runs up to a cutoff four weeks before the latest run, and are
then backtested against that run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.observations import sightings
from platerank.functions.times import DEFAULT_NOW, timestamp_sql
from platerank.learning.metrics import report_metrics
from platerank.learning.pace import days_between_sql, compute_review_deltas
from platerank.sources.runs import get_latest_run
from platerank.sources.scratch import materialize
from platerank.sources.store import publish
from platerank.sources.tables import read_table

FORECAST_HORIZON = timedelta(days=28)

# Weight, in days, of the global review rate when smoothing each place's own rate.
_PRIOR_DAYS = 2

# Cap on the reviews per day a place contributes to the global rate, to limit outlier influence.
_MAX_PRIOR_RATE = 3

# Point-in-time features of a rating. Each has low cardinality, so the examples aggregate into a
# bounded table of counts before the model is fitted.
_RATING_FEATURES = {
    "level": "round(rating - 4, 1)",
    "at_top": "double(rating >= 5)",
    "drift": "least(greatest(round(rating - first(rating) {so_far}, 1), -0.3), 0.3)",
    "has_risen": "double(rating > min(rating) {so_far})",
    "has_fallen": "double(rating < max(rating) {so_far})",
    "exposure": "least(round(log10(coalesce(review_count, 0) + 1D)), 5)",
}

# A rating is labeled only if the place is observed again at most this long before the horizon.
_OUTCOME_TOLERANCE = timedelta(days=7)

_PROBABILITY_DECIMALS = 4


def forecast_counts(
    history: DataFrame, cutoff: datetime, target: datetime
) -> DataFrame:
    """Return each place's ``last_count`` as of the cutoff and ``forecast_count`` at ``target``.

    Extrapolates each place's review rate, excluding bursts and purges as one-off events. Rates
    based on a short history are shrunk toward the global rate.
    """
    is_normal = "anomaly IS NULL AND gained >= 0"
    place_stats = materialize(
        compute_review_deltas(history.filter(f"run_ts <= {timestamp_sql(cutoff)}"))
        .groupBy("place_id")
        .agg(
            expr("max_by(review_count, run_ts) AS last_count"),
            expr("max(run_ts) AS last_run"),
            expr(f"sum(if({is_normal}, CAST(gained AS decimal(19, 0)), 0)) AS gained"),
            expr(f"sum(if({is_normal}, CAST(days AS decimal(12, 4)), 0)) AS days"),
        )
    )
    capped_gain = f"double(sum(least(gained, {_MAX_PRIOR_RATE} * days)))"
    global_rate = place_stats.selectExpr(
        f"coalesce(try_divide({capped_gain}, double(sum(days))), 0)"
    )
    smoothed_rate = f"(gained + overall * {_PRIOR_DAYS}) / (days + {_PRIOR_DAYS})"
    days_ahead = days_between_sql("last_run", timestamp_sql(target))
    return place_stats.withColumn("overall", global_rate.scalar()).selectExpr(
        "place_id",
        "last_count",
        f"last_count + {smoothed_rate} * {days_ahead} AS forecast_count",
    )


def rise_probabilities(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each place's ``last_rating`` as of the cutoff and its ``rise_probability``.

    This is the probability that the rating is higher one forecast horizon later, estimated by a
    logistic regression trained on earlier ratings whose outcome is already known.
    """
    window_spec = "PARTITION BY place_id ORDER BY run_ts"
    past_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    start, end = (
        f"INTERVAL {t.days} DAYS FOLLOWING"
        for t in (FORECAST_HORIZON - _OUTCOME_TOLERANCE, FORECAST_HORIZON)
    )
    outcome_window = f"OVER ({window_spec} RANGE BETWEEN {start} AND {end})"
    features = ", ".join(
        sql.format(so_far=past_window) for sql in _RATING_FEATURES.values()
    )
    ratings = materialize(
        history.filter(
            f"run_ts <= {timestamp_sql(cutoff)} AND rating IS NOT NULL"
        ).selectExpr(
            "place_id",
            "rating",
            f"array({features}) AS features",
            f"double(last(rating) {outcome_window} > rating) AS label",
            f"lead(run_ts) OVER ({window_spec}) IS NULL AS is_last",
        )
    )
    examples = ratings.filter("label IS NOT NULL")
    log_odds = _fit_log_odds(examples.groupBy("features", "label").count())
    return ratings.filter("is_last").selectExpr(
        "place_id",
        "rating AS last_rating",
        f"round(1 / (1 + exp(-({log_odds}))), {_PROBABILITY_DECIMALS}) AS rise_probability",
    )


def _fit_log_odds(counts: DataFrame) -> str:
    """Fit a logistic regression to count-weighted examples and return SQL for its log odds."""
    # Add one all-zero example per class so the fit is defined even when history is short.
    pseudo_examples = counts.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_RATING_FEATURES)})", "double(id)", "1L"
    )
    # At most 41 * 7 * 4 * 6 * 2 rows. Sorting them in one partition makes the fit deterministic.
    sorted_counts = (
        counts.union(pseudo_examples)
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
    )
    training = materialize(sorted_counts).withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(training)
    terms = (
        f"{weight}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return " + ".join([f"{model.intercept}D", *terms])


def backtest_counts(observations: DataFrame) -> DataFrame:
    """Join forecasts made one horizon before the latest run to that run's ``actual_count``."""
    history, latest_run, actuals = _split_at_latest_run(observations)
    return (
        forecast_counts(history, latest_run - FORECAST_HORIZON, latest_run)
        .join(actuals, "place_id", "left")
        .selectExpr(
            "place_id", "last_count", "review_count AS actual_count", "forecast_count"
        )
    )


def backtest_rises(observations: DataFrame) -> DataFrame:
    """Join probabilities predicted one horizon before the latest run to the ``rose`` outcome."""
    history, latest_run, actuals = _split_at_latest_run(observations)
    return (
        rise_probabilities(history, latest_run - FORECAST_HORIZON)
        .join(actuals, "place_id", "left")
        .selectExpr(
            "place_id",
            "last_rating",
            "rating > last_rating AS rose",
            "rise_probability",
        )
    )


def _split_at_latest_run(
    observations: DataFrame,
) -> tuple[DataFrame, datetime, DataFrame]:
    latest_run = get_latest_run(observations) or DEFAULT_NOW
    history = sightings(observations).select(
        "place_id", "run_ts", "rating", "review_count"
    )
    return history, latest_run, history.filter(f"run_ts = {timestamp_sql(latest_run)}")


def compute_forecast_errors(backtest: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a no-change baseline."""
    return backtest.selectExpr(
        "count(actual_count) AS actual_counts",
        "avg(abs(forecast_count - actual_count)) AS forecast_error",
        "avg(abs(last_count - actual_count)) AS no_change_error",
    )


def compute_auc(backtest: DataFrame) -> DataFrame:
    """Compute the ROC ``auc``: how often a place whose rating rose outranks one whose did not."""
    # Probabilities are rounded, so the unpartitioned window runs over a bounded histogram.
    return (
        backtest.groupBy("rise_probability")
        .agg(expr("count_if(rose) AS rose"), expr("count_if(NOT rose) AS stayed"))
        .selectExpr(
            "*", "sum(stayed) OVER (ORDER BY rise_probability) - stayed / 2 AS beaten"
        )
        .selectExpr(
            "coalesce(sum(rose + stayed), 0) AS outcomes",
            "try_divide(sum(rose * beaten), double(sum(rose)) * sum(stayed)) AS auc",
        )
    )


@job
def forecast_review_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast review counts four weeks ahead, and report the error on the latest run."""
    backtest = backtest_counts(read_table(spark, data_dir, "place_snapshots"))
    backtest = publish(backtest, out_dir, "review_forecasts")
    report_metrics(
        compute_forecast_errors(backtest), out_dir, "review_forecast_metrics"
    )
    return backtest


@job
def predict_hot_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each place's probability of a higher rating in four weeks, and report the AUC."""
    backtest = backtest_rises(read_table(spark, data_dir, "place_snapshots"))
    backtest = publish(backtest, out_dir, "rise_probabilities")
    report_metrics(compute_auc(backtest), out_dir, "rise_probability_metrics")
    return backtest
