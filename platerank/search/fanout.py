"""Fan out the planned search requests to the search service from the executors."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platerank.functions.times import timestamp_sql
from platerank.search.responses import ID_ONLY_FIELDS, parse_responses
from platerank.sources import files
from platerank.sources.inputs import input_path, read_input_or_empty
from platerank.sources.runs import run_label
from platerank.sources.schemas import RESPONSES, to_ddl
from platerank.sources.scratch import materialize

# Takes a row of the search grid as a dict, and returns the response body or raises.
Fetcher = Callable[[dict], str | None]

# Commit each task's output as soon as the task finishes, rather than at job commit.
_COMMIT_PER_TASK_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def fetch_searches(
    searches: DataFrame,
    fetch: Fetcher,
    run_ts: datetime,
    data_dir: str,
    *,
    attempts: int = 1,
    searches_per_task: int = 500,
    parallel_calls: int = 4,
) -> DataFrame:
    """Append each search's body or error to ``search_responses`` and return the run's rows.

    API calls are billed, so each response is cached in the run's directory under
    ``fetch_receipts`` as soon as it arrives, and task retries and restarts read it from there.
    Only calls that were in flight during an interruption are repeated. The directory can be
    deleted once this function has returned.

    A failing search is tried up to ``attempts`` times in total. Each task makes up to
    ``parallel_calls`` concurrent calls. Speculative execution must be disabled.
    """

    def read_run_responses() -> DataFrame:
        responses = read_input_or_empty(
            searches.sparkSession, data_dir, "search_responses"
        )
        return responses.filter(f"run_ts = {timestamp_sql(run_ts)}")

    planned_searches = searches.selectExpr("*", f"{timestamp_sql(run_ts)} AS run_ts")
    cache_uri = files.qualified_uri(
        searches.sparkSession, f"{data_dir}/fetch_receipts/{run_label(run_ts)}"
    )
    for _ in range(attempts):
        pending = materialize(
            _get_pending_searches(planned_searches, read_run_responses(), attempts)
        )
        num_tasks = math.ceil(pending.count() / searches_per_task)
        if not num_tasks:
            break
        responses = _execute_searches(
            pending.repartition(num_tasks, "request_seq"),
            fetch,
            parallel_calls,
            cache_uri,
        )
        writer = responses.selectExpr(*RESPONSES).write.options(
            **_COMMIT_PER_TASK_OPTIONS
        )
        writer.parquet(input_path(data_dir, "search_responses"), mode="append")
    return read_run_responses()


def _get_pending_searches(
    planned_searches: DataFrame, responses: DataFrame, attempts: int
) -> DataFrame:
    """Return searches that have not succeeded and have attempts left, with the next ``response_id``."""
    attempt_history = (
        parse_responses(responses, ID_ONLY_FIELDS)
        .groupBy("request_seq")
        .agg(
            expr("count(DISTINCT response_id) AS made"),
            expr("bool_or(reason IS NULL) AS ok"),
        )
    )
    # Hashing the run and attempt gives widely spaced base offsets, so IDs are stable on restart.
    response_id_sql = (
        "shiftrightunsigned(xxhash64(run_ts, made), 2) + request_seq AS response_id"
    )
    return (
        planned_searches.join(attempt_history, "request_seq", "left")
        .filter(f"made IS NULL OR (made < {attempts} AND NOT ok)")
        .selectExpr(*planned_searches.columns, response_id_sql)
    )


def _execute_searches(
    searches: DataFrame, fetch: Fetcher, parallel_calls: int, cache_uri: str
) -> DataFrame:
    response_fields = {
        "body": pa.string(),
        "error": pa.string(),
        "received_at": pa.timestamp("us"),
    }

    def fetch_response(search: dict) -> dict:
        try:
            response = {"body": fetch(search)}
        except Exception as exc:
            response = {"error": f"{type(exc).__name__}: {exc}"}
        return {
            **response,
            "received_at": datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, cache_dir = pyarrow.fs.FileSystem.from_uri(cache_uri)
        filesystem.create_dir(cache_dir)

        def fetch_with_cache(search: dict) -> dict:
            cache_path = f"{cache_dir}/{search['response_id']}.json"
            if filesystem.get_file_info(cache_path).is_file:
                with filesystem.open_input_stream(cache_path) as stream:
                    response = json.loads(stream.read())
            else:
                response = fetch_response(search)
                temp_path = f"{cache_dir}/draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(json.dumps(response).encode())
                filesystem.move(temp_path, cache_path)
            received_at = datetime.fromisoformat(response["received_at"])
            return {**search, **response, "received_at": received_at}

        with ThreadPoolExecutor(parallel_calls) as pool:
            for batch in batches:
                response_rows = list(pool.map(fetch_with_cache, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(
                    response_rows, pa.schema([*batch.schema, *response_fields.items()])
                )

    schema = {
        **dict(searches.dtypes),
        **{name: RESPONSES[name] for name in response_fields},
    }
    return searches.mapInArrow(fetch_partition, to_ddl(schema))
