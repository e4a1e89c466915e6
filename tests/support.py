"""Test data builders and helpers for comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from platerank.plain_sql import render_sql
from platerank.sources.schemas import INPUT_TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def append_input_file(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table_name], rows),
        table_dir / f"part-{part_index}.parquet",
    )


def write_tables(data_dir, tables):
    """Write all input tables, empty where no rows are given, and return the data directory."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def weekly_run_ts(week):
    """Return a weekly run's timestamp; week 0 is the first run after the default reporting time."""
    return datetime(2024, 7, 14) + timedelta(weeks=week)


def place(place_id, **values):
    return {"place_id": place_id, "ingested_at": weekly_run_ts(-1), **values}


def make_observation(observation_id, run, place_id, **values):
    keys = {
        "observation_id": observation_id,
        "run_ts": weekly_run_ts(run),
        "neighborhood": "North",
    }
    return place(place_id, **{**keys, "ingested_at": weekly_run_ts(run), **values})


def make_event(event_id, place_id, detected_at, old=None, new=None):
    return {
        "event_id": event_id,
        "place_id": place_id,
        "change_type": "UPDATE" if old else "INSERT",
        "old_value": old and json.dumps(old),
        "new_value": json.dumps(new or {}),
        "detected_at": detected_at and datetime.fromisoformat(detected_at),
    }


def make_response(response_id, run, request_seq, places=(), **values):
    return {
        "response_id": response_id,
        "run_ts": weekly_run_ts(run),
        "request_seq": request_seq,
        "area_id": request_seq,
        "neighborhood": f"Area {request_seq}",
        "included_type": "restaurant",
        "received_at": weekly_run_ts(run),
        "body": json.dumps({"places": list(places)}),
        **values,
    }


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows):
    def sort_key(row):
        return [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert left == tuple(
            a if _floats_close(a, b) else b for a, b in zip(left, right)
        )
    assert len(actual) == len(expected)


def _floats_close(a, b):
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9)
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, query_name):
    columns, rows = run_sql(data_dir, render_sql(query_name))
    assert rows, "an empty result would prove nothing"
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def haversine_distance_m(a, b):
    """Return the great-circle distance in meters between two (lat, lng) pairs."""
    dlat = math.radians(b[0] - a[0])
    dlng = math.radians(b[1] - a[1])
    scale = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = math.sin(dlat / 2) ** 2 + scale * math.sin(dlng / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def brute_force_components(nodes, edges):
    """Return a graph's connected components, using a naive reference implementation."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the sets of members."""
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))
