"""Tests for the corpus jobs' physical plans and command-line interface."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from platerank.llm.__main__ import main
from platerank.llm.credentials import secret_spans
from platerank.llm.decontamination import benchmark_overlap
from platerank.llm.personal_data import personal_data_spans
from platerank.llm.quality_rules import quality_verdicts
from platerank.sources.store import read_published


@pytest.mark.parametrize(
    "job", [personal_data_spans, quality_verdicts, secret_spans, benchmark_overlap]
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plans
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["quality_verdicts", "--input", sample_dir, "--output", str(tmp_path)])
    assert read_published(spark, str(tmp_path), "quality_verdicts").count() == 1000
