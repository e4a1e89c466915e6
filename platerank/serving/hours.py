"""Parse opening hours into display rows, filterable time ranges and hourly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, posexplode, split

from platerank.catalog import job
from platerank.changes.observations import get_latest_observations
from platerank.functions.json_text import parse_string_array
from platerank.functions.text import to_sql_literals, strip
from platerank.sources.tables import read_table

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MINUTES_PER_DAY = 24 * 60
_HOURS_PER_WEEK = 7 * 24

# Separates a day from its hours: a colon plus whitespace, or two or more whitespace characters.
_SEPARATOR_PATTERN = r"(?U):\s+|\s{2,}"

_TIME_PATTERN = "(?:1[0-2]|[1-9]):[0-5][0-9]"
_RANGE_PATTERN = f"{_TIME_PATTERN}(?: [AP]M)? [–-] {_TIME_PATTERN} [AP]M"
_ENTRY_PATTERN = rf"\A(?:{'|'.join(WEEKDAYS)}): (?:Open 24 hours|{_RANGE_PATTERN}(?:, {_RANGE_PATTERN})*+)\z"


def format_opening_hours(places: DataFrame) -> DataFrame:
    """Explode the JSON string ``hours`` into one row per entry, split into day and hours.

    A value that is not a JSON array of strings is treated as a single entry. An entry without a
    separator is returned unchanged in ``day_name``.
    """
    entries = coalesce(parse_string_array("hours"), array("hours"))
    return (
        places.filter("hours <> ''")
        .select("place_id", posexplode(entries).alias("pos", "entry"))
        .withColumn("parts", split(strip("entry"), _SEPARATOR_PATTERN, 2))
        .selectExpr(
            "place_id",
            "pos",
            "if(size(parts) = 2, parts[0], entry) AS day_name",
            "coalesce(get(parts, 1), '') AS hours_text",
        )
    )


def parse_opening_ranges(places: DataFrame) -> DataFrame:
    """Explode the ``hours`` array into ``weekday``, ``open_minute`` and ``close_minute`` rows.

    Minutes are counted from midnight, so an overnight range closes after 1440. Entries that are
    not a weekday with time ranges, such as 'Monday: Closed', are dropped. Places are repartitioned
    before the explode, so grouping their ranges needs no further shuffle.
    """
    other_columns = [column for column in places.columns if column != "hours"]
    weekday_sql = f"int(array_position(array({to_sql_literals(*WEEKDAYS)}), substring_index(entry, ':', 1)))"
    ranges_sql = (
        "replace(substring_index(entry, ': ', -1), 'Open 24 hours', '12:00 - 12:00 AM')"
    )
    # A range splits into e.g. [11, 30, AM, -, 2, 30, PM]. A start without AM/PM uses the end's.
    open_sql = _minute_of_day_sql(hour=1, minute=2, half="if(size(parts) = 7, 3, -1)")
    end_sql = _minute_of_day_sql(hour=-3, minute=-2, half="-1")
    close_sql = f"if(ends > open_minute, ends, ends + {_MINUTES_PER_DAY})"
    return (
        places.repartition("place_id")
        .selectExpr(*other_columns, "explode(hours) AS text")
        .selectExpr(
            *other_columns, r"trim(regexp_replace(text, r'(?U)\s+', ' ')) AS entry"
        )
        .selectExpr(
            "*",
            f"explode(if(entry RLIKE r'{_ENTRY_PATTERN}', split({ranges_sql}, ', '), NULL)) span",
        )
        .selectExpr(
            *other_columns,
            f"{weekday_sql} AS weekday",
            "split(replace(span, ':', ' '), ' ') AS parts",
        )
        .selectExpr(
            *other_columns,
            "weekday",
            f"{open_sql} AS open_minute",
            f"{end_sql} AS ends",
        )
        .selectExpr(
            *other_columns, "weekday", "open_minute", f"{close_sql} AS close_minute"
        )
    )


def _minute_of_day_sql(hour: int, minute: int, half: str) -> str:
    return f"""int(element_at(parts, {hour})) % 12 * 60 + int(element_at(parts, {minute}))
               + if(element_at(parts, {half}) = 'PM', {_MINUTES_PER_DAY // 2}, 0)"""


def open_places_per_hour(places: DataFrame) -> DataFrame:
    """Count the rated places open on each hour of the week, per neighborhood, and pick the best."""
    rated_places = places.filter("rating IS NOT NULL AND neighborhood IS NOT NULL")
    hour_slots_sql = f"""transform(
        filter(sequence(open_minute div 60, close_minute div 60),
               h -> h * 60 >= open_minute AND h * 60 < close_minute),
        h -> int(((weekday - 1) * 24 + h) % {_HOURS_PER_WEEK}))"""
    return (
        parse_opening_ranges(
            rated_places.select("place_id", "neighborhood", "rating", "hours")
        )
        .groupBy("place_id", "neighborhood", "rating")
        .agg(expr(f"array_distinct(flatten(collect_list({hour_slots_sql}))) AS slots"))
        .selectExpr("* EXCEPT (slots)", "explode(slots) AS slot")
        .groupBy("neighborhood", "slot")
        .agg(
            expr("count(*) AS open_places"),
            expr("min(struct(-rating, place_id)).place_id AS best_place_id"),
            expr("max(rating) AS best_rating"),
        )
        .selectExpr(
            "neighborhood",
            "int(slot div 24 + 1) AS weekday",
            "slot % 24 AS hour_of_day",
            "* EXCEPT (neighborhood, slot)",
        )
    )


@job
def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each place's latest opening hours into day and hours rows for its card."""
    return format_opening_hours(
        get_latest_observations(read_table(spark, data_dir, "place_snapshots"))
    )


@job
def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every place's opening hours into weekly time ranges."""
    places = read_table(spark, data_dir, "raw_restaurants")
    return parse_opening_ranges(places.select("place_id", "hours")).distinct()


@job
def open_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open places per neighborhood and hour of the week, and pick the top rated."""
    return open_places_per_hour(read_table(spark, data_dir, "raw_restaurants"))
