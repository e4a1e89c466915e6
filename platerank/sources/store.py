"""Versioned Parquet tables with atomic overwrites and appends.

Overwriting a Parquet folder in place loses data if the job fails, and exposes partial results to
readers in the meantime. Each write therefore goes to a new version folder, which becomes visible
only once it contains an empty commit marker. Committed versions are never modified or deleted.
A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from platerank.sources import files
from platerank.sources.runs import run_label_sql
from platerank.sources.schemas import Schema, to_ddl
from platerank.sources.scratch import cached, output_folder

COMMIT_MARKER = "_COMMITTED"
_NOTES = "_NOTES"
_VERSION_PATTERN = "v[0-9]*"


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


class VersionStore:
    """Manages the numbered version folders under one path, such as ``v00000003-<label>``.

    The label is the input's high-water mark at write time (a run or a streaming micro-batch), and
    ``notes`` hold additional commit metadata. Both are committed with the data, so a restarted
    job knows exactly where to resume.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def committed(self) -> list[str]:
        """Return the committed version folders, oldest first."""
        markers = files.glob_paths(
            self.spark, self.path, f"{_VERSION_PATTERN}/{COMMIT_MARKER}"
        )
        return [f"{self.path}/{marker.split('/')[0]}" for marker in markers]

    def label(self) -> str:
        """Return the latest committed version's label, or '' if there is none."""
        folders = self.committed()
        return parse_version_label(folders[-1]) if folders else ""

    def covers(self, label: str) -> bool:
        """Return whether the latest committed version has this label or a later one."""
        return any(
            parse_version_label(folder) >= label for folder in self.committed()[-1:]
        )

    def number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(
            (
                parse_version_number(folder.rpartition("/")[2])
                for folder in self.committed()
            ),
            default=0,
        )

    def notes(self) -> dict:
        """Return the latest committed version's metadata."""
        paths = [f"{folder}/{_NOTES}" for folder in self.committed()[-1:]]
        if not paths or not files.exists(self.spark, paths[0]):
            return {}
        return json.loads(files.read_text(self.spark, paths[0]))

    def is_same(self, other: VersionStore) -> bool:
        """Return whether both stores refer to the same table, even through different paths."""
        table_id = self.notes().get("identity", self.path)
        return table_id == other.notes().get("identity", other.path)

    @contextmanager
    def commit(self, label: str = "", notes: dict | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it atomically when the block succeeds.

        The block may still update ``notes``, which are merged over the previous version's
        metadata and committed with the data.
        """
        versions = files.glob_paths(self.spark, self.path, _VERSION_PATTERN)
        next_version = parse_version_number(versions[-1]) + 1 if versions else 1
        folder = f"{self.path}/v{next_version:08d}" + (f"-{label}" if label else "")
        yield folder
        metadata = {"identity": uuid.uuid4().hex, **self.notes(), **(notes or {})}
        files.write_text(self.spark, f"{folder}/{_NOTES}", json.dumps(metadata))
        files.touch(self.spark, f"{folder}/{COMMIT_MARKER}")

    def unused(self) -> list[str]:
        """Return the folders that no new reader needs: by default, those of failed writes."""
        committed = self.committed()
        versions = files.glob_paths(self.spark, self.path, _VERSION_PATTERN)
        uncommitted = {f"{self.path}/{version}" for version in versions} - set(
            committed
        )
        # A folder newer than the latest commit may be a write in progress.
        return sorted(
            folder for folder in uncommitted if committed and folder < committed[-1]
        )

    def scan(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        """Recursively read all Parquet files under ``folders``."""
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *folders, recursiveFileLookup=True
        )


def parse_version_label(folder: str) -> str:
    """Extract the label from a version folder's name."""
    return folder.rpartition("/")[2].partition("-")[2]


def parse_version_number(path: str) -> int:
    """Extract the version number from a relative path that starts with a version folder."""
    return int(path[1:9])


class RunPartitionedTable(VersionStore):
    """A table partitioned by run, where each write adds or overwrites whole runs.

    The commit metadata lists the current partition folders, so reads of recent runs skip the rest.
    """

    def run_folders(self, since: str = "") -> list[str]:
        """Return the current folders of run ``since`` and later runs, relative to the table."""
        return [
            run_folder
            for run_folder in self.notes().get("runs", [])
            if run_of(run_folder) >= since
        ]

    def scan_runs(self, run_folders: Sequence[str], schema: Schema) -> DataFrame:
        """Read the given run folders, whose paths are relative to the table."""
        return self.scan(
            [f"{self.path}/{run_folder}" for run_folder in run_folders], schema
        )

    def write_runs(
        self, df: DataFrame, run_ts_column: str, folder: str, subfolder: str
    ) -> list[str]:
        """Write ``df`` to a new version, partitioned by run, and return the partition folders."""
        labeled = df.selectExpr("*", f"{run_label_sql(run_ts_column)} AS run")
        labeled.write.partitionBy("run").parquet(f"{folder}/{subfolder}")
        return files.glob_paths(
            self.spark, self.path, f"{folder.rpartition('/')[2]}/{subfolder}/run=*"
        )


def run_of(folder: str) -> str:
    """Extract the run label from a partition folder's path."""
    return folder.rpartition("run=")[2]


class OverwriteTable(VersionStore):
    """A table that each write fully overwrites. Reads return ``seed`` until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        seed: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.seed = seed

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        latest = self.committed()[-1:]
        if not latest and self.seed is not None:
            return self.seed
        return self.scan(latest, self.schema)

    def replace(
        self, df: DataFrame, label: str = "", notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may derive from this table."""
        with self.commit(label, notes) as folder:
            df.selectExpr(*self.schema).write.parquet(folder)
        return self.scan([folder], self.schema)

    def unused(self) -> list[str]:
        """Return the folders of failed writes and superseded versions."""
        return super().unused() + self.committed()[:-1]


class AppendOnlyTable(VersionStore):
    """A table that each write appends to."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.committed(), self.schema)

    def append(self, df: DataFrame, label: str = "", notes: dict | None = None) -> None:
        """Append ``df`` atomically."""
        with self.commit(label, notes) as folder:
            df.selectExpr(*self.schema).write.parquet(folder)


class PartitionedTable(VersionStore):
    """A partitioned table where each write overwrites only the affected partitions.

    ``partition_sql`` is a low-cardinality SQL expression, such as a row's month or hash bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, partition_sql: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.part = f"CAST({partition_sql} AS string) AS part"

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self.scan(list(self._current_folders().values()), self.schema)

    def read_beside(self, df: DataFrame) -> DataFrame | None:
        """Read the stored partitions that ``df`` affects, or return None if ``df`` is empty."""
        affected = {row.part for row in df.selectExpr(self.part).distinct().collect()}
        folders = [
            folder
            for partition, folder in self._current_folders().items()
            if partition in affected
        ]
        return self.scan(folders, self.schema) if affected else None

    def write_parts(self, df: DataFrame, folder: str) -> None:
        """Write complete partitions to a new version folder."""
        with_partition = df.selectExpr(*self.schema, self.part)
        with_partition.hint("rebalance", "part").write.partitionBy("part").parquet(
            folder
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions that ``updates`` affects with ``merge_fn(existing, updates)``."""
        with cached(updates):
            if (existing := self.read_beside(updates)) is not None:
                with self.commit(label, notes) as folder:
                    self.write_parts(merge_fn(existing, updates), folder)

    def _current_folders(self) -> dict[str, str]:
        committed = set(self.committed())
        partition_folders = {}
        for relative_path in files.glob_paths(
            self.spark, self.path, f"{_VERSION_PATTERN}/*=*"
        ):
            version, _, partition_spec = relative_path.partition("/")
            if f"{self.path}/{version}" in committed:
                partition_folders[partition_spec.partition("=")[2]] = (
                    f"{self.path}/{relative_path}"
                )
        return partition_folders


def publish(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output folder and read it back."""
    spark = df.sparkSession
    return OverwriteTable(
        spark, f"{output_folder(spark, out_dir)}/{name}", dict(df.dtypes)
    ).replace(df)


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest version of a table that a job fully overwrites."""
    folders = VersionStore(spark, f"{out_dir}/{name}").committed()
    if not folders:
        raise FileNotFoundError(f"No table {name} has been published in {out_dir}.")
    return spark.read.parquet(folders[-1])
