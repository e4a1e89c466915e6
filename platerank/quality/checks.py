"""Declarative, non-blocking data quality checks for the staging models and the score table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.text import to_sql_literals
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import SCORES_TABLE, score_places
from platerank.scoring.staging import (
    CHANGE_TYPES,
    EVENTS_VIEW,
    PLACES_VIEW,
    read_staged_events,
    read_staged_places,
)
from platerank.sources.store import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelChecks:
    """Constraints for one model: a unique ``key``, not-null columns and accepted values."""

    model: str
    key: str
    not_null: Sequence[str]
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def tests(self) -> list[tuple[str, str, str]]:
        """Return each check's column, name and SQL predicate for rows that could fail it."""
        return [
            (self.key, "unique", f"{self.key} IS NOT NULL"),
            *((column, "not_null", f"{column} IS NULL") for column in self.not_null),
            *(
                (
                    column,
                    "accepted_values",
                    f"{column} NOT IN ({to_sql_literals(*values)})",
                )
                for column, values in self.accepted.items()
            ),
        ]


CHECKS = (
    ModelChecks(
        PLACES_VIEW,
        key="place_id",
        not_null=("place_id", "name", "rating", "review_count", "neighborhood"),
    ),
    ModelChecks(
        EVENTS_VIEW,
        key="event_id",
        not_null=("event_id", "place_id", "change_type", "detected_at"),
        accepted={"change_type": CHANGE_TYPES},
    ),
    ModelChecks(
        SCORES_TABLE,
        key="place_id",
        not_null=(
            "place_id",
            "rating_score",
            "popularity_score",
            "velocity_score",
            "hidden_gem_score",
            "newcomer_score",
        ),
    ),
)

# For each check type, the aggregate that turns per-value row counts into a failure count.
_FAILURE_COUNT_SQL = {
    "not_null": "sum(count)",
    "unique": "sum(int(count > 1))",
    "accepted_values": "count(*)",
}


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[ModelChecks] = CHECKS
) -> DataFrame:
    """Run the checks and return one row per check with its ``failures`` count.

    The count is of rows for 'not_null', and of distinct values for 'unique' and 'accepted_values'.
    Each model is scanned once, regardless of how many checks it has.
    """
    return reduce(DataFrame.union, (_check_model(models[c.model], c) for c in checks))


def _check_model(df: DataFrame, checks: ModelChecks) -> DataFrame:
    stack_exprs, result_exprs = [], []
    for index, (column, name, condition) in enumerate(checks.tests()):
        stack_exprs.append(f"if({condition}, {index}, NULL), string({column})")
        failures_sql = (
            f"coalesce({_FAILURE_COUNT_SQL[name]} FILTER (WHERE test = {index}), 0)"
        )
        result_exprs.append(
            f"struct({to_sql_literals(checks.model, column, name)}, {failures_sql})"
        )
    return (
        df.selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (test, value)"
        )
        .filter("test IS NOT NULL")
        .groupBy("test", "value")
        .count()
        .agg(expr(f"array({', '.join(result_exprs)}) AS results"))
        .selectExpr("inline(results) AS (model, column_name, check_name, failures)")
        .selectExpr("*", "failures = 0 AS passed")
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed, logging a warning for each failed check."""
    failed_checks = report.filter("NOT passed").collect()
    for model, column, check, failures, _ in failed_checks:
        log.warning("Check %s on %s.%s has %d failures", check, model, column, failures)
    return not failed_checks


def find_rows_with_nulls(
    models: Mapping[str, DataFrame], checks: Sequence[ModelChecks] = CHECKS
) -> DataFrame:
    """Return the keys of the rows that fail each not-null check."""

    def explode_null_columns(check: ModelChecks) -> DataFrame:
        null_columns_sql = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in check.not_null
        )
        return models[check.model].selectExpr(
            f"{to_sql_literals(check.model)} AS model",
            f"explode(array({null_columns_sql})) AS column_name",
            f"{check.key} AS row_key",
        )

    return (
        reduce(DataFrame.union, map(explode_null_columns, checks))
        .filter("column_name IS NOT NULL")
        .groupBy("model", "column_name", "row_key")
        .agg(expr("count(*) AS failing_rows"))
    )


def _read_models(
    spark: SparkSession, data_dir: str, now: datetime
) -> dict[str, DataFrame]:
    places = read_staged_places(spark, data_dir)
    events = read_staged_events(spark, data_dir)
    scores = score_places(places, events, now)
    return {PLACES_VIEW: places, EVENTS_VIEW: events, SCORES_TABLE: scores}


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run all 19 checks, write the report and log a warning for each failed check."""
    report = publish(
        run_checks(_read_models(spark, data_dir, now)), out_dir, "quality_report"
    )
    all_passed(report)
    return report


@job
def check_not_null(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Write the keys of the rows that fail not-null checks, for inspection."""
    return publish(
        find_rows_with_nulls(_read_models(spark, data_dir, now)),
        out_dir,
        "null_failures",
    )
