"""Export the score table as JSON Lines, for a service that handles requests without Spark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores
from platerank.serving.recommend import RECORD_COLUMNS
from platerank.sources.schemas import SCORES, to_ddl
from platerank.sources.scratch import output_folder
from platerank.sources.store import VersionStore

RECORDS = {name: SCORES[name] for name in RECORD_COLUMNS}

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in a single ``value`` column."""
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("value"))


def write_records(scores: DataFrame, out_dir: str) -> str:
    """Replace the export with one JSON object per place and return its directory."""
    with VersionStore(scores.sparkSession, f"{out_dir}/records").commit() as export_dir:
        scores.selectExpr(*RECORDS).write.options(**_JSON_OPTIONS).json(export_dir)
    return export_dir


def read_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported records, adding ``key_count``, the number of JSON keys on each line."""
    record = from_json("value", to_ddl(RECORDS), _JSON_OPTIONS)
    return (
        spark.read.text(export_dir)
        .withColumn("record", record)
        .selectExpr("record.*", "size(json_object_keys(value)) AS key_count")
    )


@job
def export_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Export the scored places as JSON Lines and return the records read back from the export."""
    export_dir = write_records(
        compute_scores(spark, data_dir, now), output_folder(spark, out_dir)
    )
    return read_records(spark, export_dir)
