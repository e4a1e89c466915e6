"""Time cutoff helpers. Jobs take ``now`` instead of reading the clock, for reproducible reruns."""

from __future__ import annotations

from datetime import datetime, timezone

# Default reporting time for jobs called without ``now``.
DEFAULT_NOW = datetime(2024, 7, 7, 12)


def timestamp_sql(moment: datetime) -> str:
    """Return a SQL literal for ``moment`` in UTC, independent of the session time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def days_before_sql(moment: str, days: int) -> str:
    """Return SQL for the timestamp ``days`` days before the SQL expression ``moment``."""
    return f"({moment} - INTERVAL {days} DAYS)"


def midnight_before_sql(moment: str, days: int) -> str:
    """Return SQL for the start of the day ``days`` days before ``moment``."""
    return f"CAST(date_sub(CAST({moment} AS date), {days}) AS timestamp_ntz)"
