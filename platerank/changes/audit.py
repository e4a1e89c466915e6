"""Detect missing, duplicate and out-of-order events in the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.history import filter_valid_changes
from platerank.operators.sequence import with_sequence
from platerank.operators.skew import has_hot_key
from platerank.scoring.staging import stage_events
from platerank.sources.tables import read_table


def find_chain_violations(events: DataFrame) -> DataFrame:
    """Return the events that break their place's event chain.

    A valid chain is one INSERT followed by UPDATEs, where each event's old rating and review
    count match the previous event's new values.
    """
    changes = filter_valid_changes(events)
    sequenced = with_sequence(
        stage_events(changes).distinct(),
        keys=["place_id"],
        order=["detected_at", "event_id"],
        carry=["event_id", "new_rating", "new_review_count"],
        split=has_hot_key(changes, ["place_id"]),
    )
    return sequenced.selectExpr(
        "event_id",
        "place_id",
        "detected_at",
        """CASE WHEN position = 1 THEN if(change_type = 'UPDATE', 'starts_with_update', NULL)
                WHEN change_type = 'INSERT' THEN 'extra_insert'
                WHEN old_rating IS DISTINCT FROM previous.new_rating
                  OR old_review_count IS DISTINCT FROM previous.new_review_count
                THEN 'broken_chain' END AS problem""",
        "previous.event_id AS previous_event_id",
    ).filter("problem IS NOT NULL")


@job
def log_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that are inconsistent with the previous event for the same place."""
    return find_chain_violations(read_table(spark, data_dir, "cdc_events"))
