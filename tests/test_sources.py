"""Test table reads and atomic writes."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from platerank.functions.times import timestamp_sql
from platerank.sources.conform import conform_to_schema
from platerank.sources.inputs import read_input_or_empty
from platerank.sources.schemas import PLACES
from platerank.sources.scratch import materialize, scratch_folder
from platerank.sources.store import (
    AppendOnlyTable,
    PartitionedTable,
    OverwriteTable,
    publish,
    read_published,
)
from tests.support import make_df, collect_sorted_rows, weekly_run_ts

ID_SCHEMA = {"id": "bigint"}


def make_failing_df(spark):
    return spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")


def test_table_can_be_overwritten_from_its_own_rows(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), ID_SCHEMA, seed=spark.range(2))
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(20,), (21,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), ID_SCHEMA)
    first_version_df = table.replace(spark.range(1), "first")
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(make_failing_df(spark), "second")
    assert (collect_sorted_rows(table.read()), table.label()) == ([(0,)], "first")

    table.replace(spark.range(5, 6), "second")
    assert (collect_sorted_rows(table.read()), table.label()) == ([(5,)], "second")
    assert collect_sorted_rows(first_version_df) == [(0,)]


def test_append_only_table_reads_only_committed_appends(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="disk full"):
        table.append(make_failing_df(spark))
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (0,)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = {"at": "timestamp_ntz", "value": "int"}
    table = PartitionedTable(spark, str(tmp_path), schema, "date(at)")
    table.merge(
        make_df(spark, schema, [(weekly_run_ts(0), 1), (weekly_run_ts(1), 2)]),
        DataFrame.union,
    )
    table.merge(make_df(spark, schema, [(weekly_run_ts(1), 3)]), DataFrame.union)
    table.merge(make_df(spark, schema, []), DataFrame.union)
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,)]
    assert [
        len(list(Path(commit_dir).glob("part=*"))) for commit_dir in table.committed()
    ] == [2, 1]


def test_published_table_is_readable_by_name(spark, tmp_path):
    out_dir = str(tmp_path / "with space-and dash")
    with pytest.raises(FileNotFoundError):
        read_published(spark, out_dir, "numbers")
    for row_count in (3, 0, 2):
        publish(spark.range(row_count), out_dir, "numbers")
        assert read_published(spark, out_dir, "numbers").count() == row_count


def test_missing_table_reads_as_empty(spark, tmp_path):
    state_df = read_input_or_empty(spark, str(tmp_path), "restaurant_hashes")
    assert state_df.isEmpty() and "last_seen" in state_df.columns


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)


def test_conform_to_schema_casts_mismatched_types(spark):
    source_df = spark.sql("""
        SELECT * FROM VALUES (float(4.3), 12.5, '["a"]', '2024-07-07T01:02:03.5', 1),
                             (NULL, 4.4, '["a"', 'soon', 2)
        AS t(RATING, REVIEW_COUNT, TYPES, INGESTED_AT, UNUSED)""")
    schema = {
        name: PLACES[name]
        for name in ("rating", "review_count", "types", "ingested_at")
    }
    conformed_df = conform_to_schema(source_df, schema)
    assert dict(conformed_df.dtypes) == schema
    assert collect_sorted_rows(conformed_df) == [
        (4.3, 13, ["a"], datetime(2024, 7, 7, 1, 2, 3, 500000)),
        (None, 4, None, None),
    ]


def test_timezone_aware_timestamp_is_converted_to_utc():
    aware_ts = datetime(2024, 7, 7, 14, tzinfo=timezone(timedelta(hours=2)))
    assert timestamp_sql(aware_ts) == "TIMESTAMP_NTZ '2024-07-07 12:00:00'"
