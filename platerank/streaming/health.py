"""Health metrics for a running collection, computed from its stream of search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from platerank.catalog import job
from platerank.operators.merge import merge_counts
from platerank.search.grid import RESULT_CAP
from platerank.search.responses import ID_ONLY_FIELDS, parse_responses
from platerank.sources.inputs import stream_input
from platerank.sources.scratch import output_folder
from platerank.sources.store import PartitionedTable
from platerank.streaming.deliveries import process_available_updates, deduplicate_stream

_WINDOW_KEY = {"window_start": "timestamp_ntz", "included_type": "string"}
_COUNT_EXPRS = {
    "responses": "count(*)",
    "failed": "count_if(results IS NULL)",
    "empty": "count_if(results = 0)",
    "at_cap": f"count_if(results >= {RESULT_CAP})",
    "elements": "coalesce(sum(results), 0)",
}
_HEALTH_SCHEMA = {
    **_WINDOW_KEY,
    **dict.fromkeys(_COUNT_EXPRS, "bigint"),
    "failure_rate": "double",
}


def get_result_counts(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its ``results`` count, which is null if it failed."""
    return parse_responses(responses, ID_ONLY_FIELDS).selectExpr(
        "response_id",
        "received_at",
        "included_type",
        "if(reason IS NULL, coalesce(array_size(places), 0), NULL) AS results",
    )


def count_outcomes(result_counts: DataFrame) -> DataFrame:
    """Count failed, empty and capped responses per 10-minute window and place type."""
    return (
        result_counts.groupBy(window("received_at", "10 minutes"), "included_type")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in _COUNT_EXPRS.items()))
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def _merge_outcome_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    totals = merge_counts(stored.drop("failure_rate"), arrived, list(_WINDOW_KEY))
    return totals.selectExpr("*", "failed / responses AS failure_rate")


@job
def stream_search_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor a running collection for failed, empty and capped responses, including late ones."""
    path = f"{output_folder(spark, out_dir)}/search_health"
    health_table = PartitionedTable(
        spark, path, _HEALTH_SCHEMA, "trunc(date(window_start), 'week')"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        health_table.merge(count_outcomes(batch_df), _merge_outcome_counts, label)

    responses = stream_input(spark, data_dir, "search_responses")
    process_available_updates(
        deduplicate_stream(get_result_counts(responses)), health_table, process_batch
    )
    return health_table.read()
