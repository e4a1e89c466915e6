"""Derive place version history (SCD Type 2) and field-level changes from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.images import NUMERIC_FIELD_PARSERS, get_image_value, parse_image
from platerank.functions.json_text import with_column_once
from platerank.operators.ranking import first_per_key
from platerank.operators.sequence import with_sequence
from platerank.operators.skew import has_hot_key
from platerank.scoring.staging import IS_CHANGE_SQL
from platerank.sources.schemas import ARRAY_FIELDS, TRACKED_FIELDS
from platerank.sources.store import publish
from platerank.sources.tables import read_table


def filter_valid_changes(events: DataFrame) -> DataFrame:
    """Return the inserts and updates with a non-null ``place_id`` and ``detected_at``."""
    return events.filter(
        f"{IS_CHANGE_SQL} AND place_id IS NOT NULL AND detected_at IS NOT NULL"
    )


def build_place_versions(events: DataFrame) -> DataFrame:
    """Build one row per place version, valid from its event until the place's next event.

    Events without a parseable after image are skipped. On timestamp ties, the highest id wins.
    """
    changes = filter_valid_changes(events)
    parsed_events = (
        with_column_once(changes, "image", parse_image("new_value"))
        .filter("image IS NOT NULL")
        .select("place_id", "detected_at", "event_id", "image")
    )
    versions = with_sequence(
        first_per_key(parsed_events, ["place_id", "detected_at"], "event_id DESC"),
        keys=["place_id"],
        order=["detected_at"],
        carry=["detected_at"],
        split=has_hot_key(changes, ["place_id"]),
    )
    return versions.withColumns(
        {f: get_image_value("image", f) for f in TRACKED_FIELDS}
    ).selectExpr(
        "place_id",
        "CAST(position AS int) AS version",
        "detected_at AS valid_from",
        "following.detected_at AS valid_to",
        "event_id",
        *TRACKED_FIELDS,
    )


def extract_field_changes(events: DataFrame) -> DataFrame:
    """Return one row per update and tracked field whose before and after values differ."""
    updates = events.filter("change_type = 'UPDATE'")
    for side in ("old", "new"):
        updates = with_column_once(
            updates, f"{side}_image", parse_image(f"{side}_value")
        )
    parsed_updates = updates.filter(
        "old_image IS NOT NULL AND new_image IS NOT NULL"
    ).select(
        "event_id",
        "place_id",
        "detected_at",
        *(
            get_image_value(f"{side}_image", field).alias(f"{side}_{field}")
            for field in TRACKED_FIELDS
            for side in ("old", "new")
        ),
    )
    changes_sql = ", ".join(map(_field_change_sql, TRACKED_FIELDS))
    return (
        parsed_updates.selectExpr(
            "event_id", "place_id", "detected_at", f"inline(array({changes_sql}))"
        )
        .filter("field IS NOT NULL")
        .selectExpr("event_id", "field", "* EXCEPT (event_id, field)")
        .distinct()
    )


def _field_change_sql(field: str) -> str:
    text_template = "{}"
    number_template = "CAST(NULL AS double)"
    if field in NUMERIC_FIELD_PARSERS:
        text_template = "CAST(NULL AS string)"
        number_template = "CAST({} AS double)"
    elif field in ARRAY_FIELDS:
        text_template = "array_join({}, '|')"
    old_col, new_col = f"old_{field}", f"new_{field}"
    return f"""
        CASE WHEN {old_col} IS DISTINCT FROM {new_col} THEN struct(
            '{field}' AS field,
            {text_template.format(old_col)} AS old_text, {text_template.format(new_col)} AS new_text,
            {number_template.format(old_col)} AS old_number, {number_template.format(new_col)} AS new_number) END"""


@job
def place_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish every version of each place with its validity period."""
    versions = build_place_versions(read_table(spark, data_dir, "cdc_events"))
    return publish(versions, out_dir, "place_history")


@job
def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields changed by each update, with their old and new values."""
    return extract_field_changes(read_table(spark, data_dir, "cdc_events"))
