"""Command-line interface to refresh tables, query recommendations, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from platerank.catalog import get_all_jobs, get_job_summary
from platerank.plans.refresh import Warehouse
from platerank.quality.checks import quality_report
from platerank.scoring.scores import SCORES_TABLE
from platerank.search.fanout import fetch_searches
from platerank.search.grid import search_grid
from platerank.serving.choices import CATEGORIES, neighborhood_list
from platerank.serving.dashboard import build_leaderboard_cards
from platerank.serving.export import to_json_lines
from platerank.serving.recommend import recommend
from platerank.serving.requests import DEFAULT_LIMIT
from platerank.session import start_session
from platerank.sources.store import publish, read_published
from platerank.sources.tables import read_table

# Exit code for a command that published its tables but failed a data quality check.
EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platerank").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platerank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *dir_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=get_job_summary(handler))
        subparser.set_defaults(command=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, help=f"folder of the {option} tables"
            )
        return subparser

    fetch_parser = add_command("fetch", _cmd_fetch, "input")
    fetch_parser.add_argument(
        "--run", required=True, type=datetime.fromisoformat, help="its UTC time"
    )
    fetch_parser.add_argument(
        "--fetcher", required=True, type=resolve_name, help="module:function"
    )
    fetch_parser.add_argument(
        "--attempts", type=int, default=1, help="the most calls per search"
    )

    add_command("refresh", _cmd_refresh, "input", "output")
    add_command("check", _cmd_check, "input", "output")
    add_command("unused", _cmd_unused, "output")

    recommend_parser = add_command("recommend", _cmd_recommend, "output")
    recommend_parser.add_argument(
        "--category", choices=[category.name for category in CATEGORIES]
    )
    recommend_parser.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    for query_parser in (
        recommend_parser,
        add_command("boards", _cmd_boards, "output"),
    ):
        query_parser.add_argument("--neighborhood")
        query_parser.add_argument("--cuisine")
        query_parser.add_argument("--price", help="a tier from 1 to 4")

    add_command("neighborhoods", _cmd_neighborhoods, "output")
    add_command("jobs", _cmd_jobs)

    run_parser = add_command("run", _cmd_run, "input", "output")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="UTC; default: the last run"
    )
    return parser


def _cmd_fetch(arguments: argparse.Namespace) -> int:
    """Execute a run's searches and write the responses to the input directory."""
    searches = search_grid(start_session(), arguments.input)
    fetch_searches(
        searches,
        arguments.fetcher,
        arguments.run,
        arguments.input,
        attempts=arguments.attempts,
    )
    return 0


def _cmd_refresh(arguments: argparse.Namespace) -> int:
    """Process new runs, publish the scores and run data quality checks."""
    spark = start_session()
    warehouse = Warehouse(spark, arguments.output, seed_dir=arguments.input)
    passed = warehouse.refresh(read_table(spark, arguments.input, "search_responses"))
    return 0 if passed else EXIT_CHECKS_FAILED


def _cmd_check(arguments: argparse.Namespace) -> int:
    """Run data quality checks on the current input tables and write the report."""
    report = quality_report(start_session(), arguments.input, arguments.output)
    return 0 if report.filter("NOT passed").isEmpty() else EXIT_CHECKS_FAILED


def _cmd_unused(arguments: argparse.Namespace) -> int:
    """List stale directories from earlier refreshes that can be deleted."""
    for folder in Warehouse(start_session(), arguments.output).unused_folders():
        print(folder)
    return 0


def _cmd_recommend(arguments: argparse.Namespace) -> int:
    """Print the top-ranked places from the published score table as JSON lines."""
    filters = (
        arguments.category,
        arguments.neighborhood,
        arguments.cuisine,
        arguments.price,
    )
    return _print_rows(
        recommend(_read_published_scores(arguments), *filters, arguments.limit)
    )


def _cmd_boards(arguments: argparse.Namespace) -> int:
    """Print the cards for the four leaderboards from the published score table as JSON lines."""
    filters = (arguments.neighborhood, arguments.cuisine, arguments.price)
    return _print_rows(
        build_leaderboard_cards(_read_published_scores(arguments), *filters).orderBy(
            "category", "rank"
        )
    )


def _cmd_neighborhoods(arguments: argparse.Namespace) -> int:
    """Print the neighborhoods in the published score table as JSON lines."""
    return _print_rows(
        neighborhood_list(_read_published_scores(arguments)).orderBy("sort_order")
    )


def _cmd_jobs(_: argparse.Namespace) -> int:
    """List the available jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:24} {get_job_summary(job)}")
    return 0


def _cmd_run(arguments: argparse.Namespace) -> int:
    """Run one job, write its output and show the first rows of the result."""
    job = get_all_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.now and "now" not in job_params:
        raise ValueError(f"{arguments.job} takes no reporting time")
    spark = start_session()
    now = arguments.now or Warehouse(spark, arguments.input).now()
    optional_args = {"now": now, "out_dir": arguments.output}
    result = job(
        spark,
        arguments.input,
        **{name: optional_args[name] for name in optional_args.keys() & job_params},
    )
    if "out_dir" not in job_params:
        result = publish(result, arguments.output, arguments.job)
    result.show()
    return 0


def _read_published_scores(arguments: argparse.Namespace) -> DataFrame:
    return read_published(start_session(), arguments.output, SCORES_TABLE)


def _print_rows(df: DataFrame) -> int:
    for (line,) in to_json_lines(df).toLocalIterator():
        print(line)
    return 0
