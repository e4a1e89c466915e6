"""Stream the full change log: its input files plus the events captured by later refreshes.

A plain file source would read uncommitted folders and would not detect that late data has replaced
a run's events. Instead, each stream has an inbox directory, and the diff between the previously
exported log and the committed log is moved into it atomically. A replaced event is emitted again
as a retraction, with ``sign`` -1.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from platerank.sources import files
from platerank.sources.inputs import stream_input
from platerank.sources.schemas import EVENTS, to_ddl
from platerank.sources.store import VersionStore
from platerank.sources.tables import ChangeStore

# ``version`` is the change log version that produced the row, or 0 for the input files.
FEED_COLUMNS = {"sign": "int", "version": "int"}
_SEEN = "_SEEN.json"


def stream_change_log(
    spark: SparkSession, data_dir: str, sink: VersionStore
) -> DataFrame:
    """Return the stream of signed change events for the query that writes to ``sink``."""
    inbox_dir = f"{sink.path}/inbox"
    _export_new_versions(ChangeStore(spark, data_dir), inbox_dir)
    inbox_reader = spark.readStream.schema(to_ddl({**EVENTS, **FEED_COLUMNS}))
    seed_events = stream_input(spark, data_dir, "cdc_events").selectExpr(
        "*", "1 AS sign", "0 AS version"
    )
    return seed_events.union(inbox_reader.parquet(f"{files.escape_glob(inbox_dir)}/v*"))


def _export_new_versions(change_store: ChangeStore, inbox_dir: str) -> None:
    spark = change_store.spark
    version = change_store.number()
    current_runs = set(change_store.run_folders())
    latest_manifest = files.glob_paths(spark, inbox_dir, f"v*/{_SEEN}")[-1:]
    exported_runs = (
        set(json.loads(files.read_text(spark, f"{inbox_dir}/{latest_manifest[0]}")))
        if latest_manifest
        else set()
    )
    if exported_runs == current_runs:
        return
    added_df, retracted_df = (
        change_store.scan_runs(sorted(runs), EVENTS).selectExpr(
            "*", f"{sign} sign", f"{version} version"
        )
        for runs, sign in (
            (current_runs - exported_runs, 1),
            (exported_runs - current_runs, -1),
        )
    )
    staging_dir = f"{inbox_dir}/staged-{uuid.uuid4().hex}"
    added_df.union(retracted_df).write.parquet(staging_dir)
    files.write_text(spark, f"{staging_dir}/{_SEEN}", json.dumps(sorted(current_runs)))
    files.rename(spark, staging_dir, f"{inbox_dir}/v{version:08d}")
