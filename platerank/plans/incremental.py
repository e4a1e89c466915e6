"""A change feed of scores, so downstream copies of the score table can avoid a full reload.

Scores are recomputed for all places, since one changed review count shifts a neighborhood's mean
and each new day shifts the cutoffs. Only the output is incremental: just the changed rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.operators.merge import upsert
from platerank.plans.refresh import Warehouse
from platerank.scoring.scores import compute_scores
from platerank.sources.schemas import SCORES_AND_FLAGS
from platerank.sources.store import OverwriteTable
from platerank.sources.tables import read_table

CURRENT_SCORES = {"place_id": "string", **SCORES_AND_FLAGS}
SCORE_CHANGES = {"place_id": "string", "action": "string", **SCORES_AND_FLAGS}


def score_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff the old and new scores and flags, returning the inserts, updates and deletes."""
    values_sql = f"struct({', '.join(SCORES_AND_FLAGS)})"
    return (
        old_df.selectExpr("place_id", f"{values_sql} AS old")
        .join(new_df.selectExpr("place_id", f"{values_sql} AS new"), "place_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "place_id",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "new.*",
        )
    )


def apply_score_changes(scores_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply ``changes_df`` to the scores and flags. This operation is idempotent."""
    return upsert(scores_df, changes_df, ["place_id"], deleted="action = 'delete'")


@job
def incremental_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Ingest new runs, update the stored scores and flags, and return the changed rows.

    The first call initializes the stored scores from the input tables as of ``now``.
    """
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)
    scores_table = OverwriteTable(
        spark, f"{warehouse.out_dir}/standings", CURRENT_SCORES
    )
    changes_table = OverwriteTable(
        spark, f"{warehouse.out_dir}/score_changes", SCORE_CHANGES
    )
    if not scores_table.committed():
        scores_table.replace(compute_scores(spark, data_dir, now))

    def apply_pending_changes() -> None:
        if not scores_table.covers(changes_table.label()):
            updated_df = apply_score_changes(scores_table.read(), changes_table.read())
            scores_table.replace(updated_df, changes_table.label())

    # A previous call may have failed after publishing its changes but before applying them.
    apply_pending_changes()
    warehouse.ingest(read_table(spark, data_dir, "search_responses"))
    label = warehouse.label()
    if not changes_table.covers(label):
        changes_table.replace(
            score_changes(scores_table.read(), warehouse.current_scores()), label
        )
        apply_pending_changes()
    return changes_table.read()
