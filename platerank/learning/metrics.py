"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from platerank.sources.store import publish

log = logging.getLogger(__name__)


def report_metrics(metrics: DataFrame, out_dir: str | None, name: str) -> None:
    """Publish a single-row metrics table under ``name`` and log its values."""
    log.info("%s: %s", name, publish(metrics, out_dir, name).first().asDict())
