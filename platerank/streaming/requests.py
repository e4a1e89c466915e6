"""Serve a stream of recommendation requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.operators.skew import salted_join
from platerank.scoring.scores import SCORES_TABLE, compute_scores
from platerank.serving.recommend import QUERY_KEY, answer_queries
from platerank.serving.requests import get_valid_requests, rejected_requests
from platerank.sources.inputs import stream_input
from platerank.sources.schemas import SCORES
from platerank.sources.scratch import output_folder
from platerank.sources.store import AppendOnlyTable, OverwriteTable
from platerank.streaming.deliveries import process_available_updates, deduplicate_stream

_ANSWERS_SCHEMA = {
    "request_id": "bigint",
    "status": "string",
    "place_ids": "array<string>",
}


def build_answer_lists(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per request, with its ``status`` and its ``place_ids`` in rank order."""
    valid_requests = get_valid_requests(requests)
    ranked_lists = (
        answer_queries(valid_requests, scores)
        .groupBy(*QUERY_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, place_id))).place_id AS place_ids"
            )
        )
    )
    answered_requests = salted_join(
        valid_requests, ranked_lists, QUERY_KEY, spread_by="request_id", how="left"
    )
    return answered_requests.selectExpr(
        "request_id", "'ok' AS status", "coalesce(place_ids, array()) AS place_ids"
    ).union(rejected_requests(requests).selectExpr("request_id", "'rejected'", "NULL"))


@job
def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Store one answer per request as requests arrive, even if they are late or duplicated.

    Answers come from the score table in ``out_dir``, which is built first if it does not exist.
    """
    out_dir = output_folder(spark, out_dir)
    scores_table = OverwriteTable(spark, f"{out_dir}/{SCORES_TABLE}", SCORES)
    if not scores_table.committed():
        scores_table.replace(compute_scores(spark, data_dir, now))
    scores = scores_table.read()
    answers_table = AppendOnlyTable(spark, f"{out_dir}/answers", _ANSWERS_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        answers_table.append(build_answer_lists(batch_df, scores), label)

    requests = stream_input(spark, data_dir, "recommendation_requests")
    process_available_updates(
        deduplicate_stream(requests), answers_table, process_batch
    )
    return answers_table.read()
