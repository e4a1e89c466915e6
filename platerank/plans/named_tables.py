"""Scoring through the Spark catalog, for users who access tables by name rather than by path."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.quality.checks import run_checks
from platerank.scoring.scores import SCORES_TABLE, score_places
from platerank.scoring.staging import (
    EVENTS_VIEW,
    PLACES_VIEW,
    register_view,
    stage_events,
    stage_places,
)
from platerank.sources import files
from platerank.sources.conform import conform_to_schema
from platerank.sources.schemas import EVENTS, PLACES
from platerank.sources.scratch import output_folder
from platerank.sources.store import OverwriteTable
from platerank.sources.tables import read_table


def publish_as_view(df: DataFrame, out_dir: str, database: str, name: str) -> DataFrame:
    """Overwrite a table, then point the persistent view ``database.name`` at the new version.

    The swap is atomic: readers of the view see the old or new version, never a partial write.
    """
    spark = df.sparkSession
    table = OverwriteTable(spark, f"{out_dir}/{database}.{name}", dict(df.dtypes))
    table.replace(df)
    version_path = unquote(files.qualified_uri(spark, table.committed()[-1])).replace(
        "`", "``"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{version_path}`"
    )
    return spark.table(f"{database}.{name}")


def score_named_tables(
    spark: SparkSession,
    places_name: str,
    events_name: str,
    out_dir: str,
    database: str,
    now: datetime,
) -> DataFrame:
    """Score the tables or views ``places_name`` and ``events_name``, and return the scores.

    The scores and their quality report are written to ``out_dir`` and registered in ``database``.
    The two staging views are session-scoped.
    """
    models = {
        PLACES_VIEW: register_view(
            stage_places(conform_to_schema(spark.table(places_name), PLACES)),
            PLACES_VIEW,
        ),
        EVENTS_VIEW: register_view(
            stage_events(conform_to_schema(spark.table(events_name), EVENTS)),
            EVENTS_VIEW,
        ),
    }
    scores_df = score_places(models[PLACES_VIEW], models[EVENTS_VIEW], now)
    models[SCORES_TABLE] = publish_as_view(scores_df, out_dir, database, SCORES_TABLE)
    publish_as_view(run_checks(models), out_dir, database, "quality_report")
    return models[SCORES_TABLE]


@job
def catalog_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    database: str = "default",
) -> DataFrame:
    """Register the raw tables as temp views, and publish the scores and report to the catalog."""
    source_names = ("raw_restaurants", "cdc_events")
    for name in source_names:
        register_view(read_table(spark, data_dir, name), name)
    return score_named_tables(
        spark, *source_names, output_folder(spark, out_dir), database, now
    )
