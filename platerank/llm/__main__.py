"""Run a corpus job on the input tables and write its output under the job's name."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from platerank.catalog import get_job_summary
from platerank.llm.bpe import token_digests
from platerank.llm.credentials import secret_spans
from platerank.llm.decontamination import benchmark_overlap
from platerank.llm.main_text import page_texts
from platerank.llm.near_duplicates import near_duplicate_classes
from platerank.llm.packing import packed_sequences
from platerank.llm.perplexity import perplexity_verdicts
from platerank.llm.personal_data import personal_data_spans
from platerank.llm.quality_rules import quality_verdicts
from platerank.llm.sharding import balanced_shards
from platerank.session import start_session
from platerank.sources.store import publish

JOBS = (
    page_texts,
    quality_verdicts,
    perplexity_verdicts,
    near_duplicate_classes,
    benchmark_overlap,
    personal_data_spans,
    secret_spans,
    token_digests,
    packed_sequences,
    balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="platerank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        for option in ("input", "output"):
            subparser.add_argument(
                f"--{option}", required=True, help=f"folder of the {option} tables"
            )
    args = parser.parse_args(argv)

    spark, job = start_session(), args.job
    if job is packed_sequences:
        job(spark, args.input, args.output)
    else:
        publish(job(spark, args.input), args.output, job.__name__)


if __name__ == "__main__":
    main()
