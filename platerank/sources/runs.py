"""Run labels, and the checksums that track how much of each run a stored table has processed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platerank.functions.times import timestamp_sql

_LABEL_FORMAT = "%Y%m%dT%H%M%S.%f"

# Maps each run label to its row count and a checksum of its row ids.
RunChecksums = dict[str, list[int]]


def run_label(run_ts: datetime | None) -> str:
    """Return a path-safe label that sorts chronologically. None gives '', which sorts first."""
    return run_ts.strftime(_LABEL_FORMAT) if run_ts else ""


def run_label_sql(run_ts: str) -> str:
    """Return the SQL equivalent of ``run_label``."""
    return f"""date_format({run_ts}, "yyyyMMdd'T'HHmmss.SSSSSS")"""


def parse_run_label(label: str) -> datetime:
    """Parse a run label into its timestamp."""
    return datetime.strptime(label, _LABEL_FORMAT)


def get_latest_run(df: DataFrame) -> datetime | None:
    """Return the latest ``run_ts``, or None if there are no rows."""
    return df.selectExpr("max(run_ts)").first()[0]


def find_changed_runs(
    df: DataFrame, id_column: str, processed: Mapping[str, list[int]]
) -> RunChecksums:
    """Return row counts and checksums for the runs that are new or differ from ``processed``.

    Only two narrow columns are read. Unlike a file listing, a checksum stays valid when the input
    is compacted, moved or replaced by a longer file.
    """
    checksum_sql = f"sum(CAST(xxhash64({id_column}) AS decimal(20, 0)))"
    run_stats = df.groupBy("run_ts").agg(F.count("*"), expr(checksum_sql)).collect()
    checksums = {
        run_label(run_ts): [count, int(total)]
        for run_ts, count, total in run_stats
        if run_ts
    }
    return {
        run: checksum
        for run, checksum in checksums.items()
        if checksum != processed.get(run)
    }


def filter_by_runs(df: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Filter to the given runs, using a predicate that is pushed down to the scan."""
    timestamps = ", ".join(timestamp_sql(parse_run_label(label)) for label in labels)
    return df.filter(f"run_ts IN ({timestamps})" if timestamps else "false")
