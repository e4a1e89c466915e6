"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from platerank.catalog import get_all_jobs
from platerank.operators.ranking import MAX_TOP_ROWS, top_per_group
from platerank.operators.skew import salted_join
from platerank.scoring.scores import compute_scores, score_table
from platerank.search.responses import read_responses, rejected_responses
from platerank.search.snapshots import build_snapshots

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# Jobs whose entire computation appears in the query plan of the returned DataFrame.
SINGLE_PLAN_JOBS = [
    "category_boards",
    "check_unique",
    "detect_changes",
    "facet_counts",
    "field_changes",
    "field_coverage",
    "log_chain_audit",
    "open_by_hour",
    "reconcile_tables",
    "restaurant_cards",
    "stale_places",
    "suspicious_reviews",
    "untracked_changes",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(get_all_jobs()[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


@pytest.mark.parametrize("count", [1, MAX_TOP_ROWS])
def test_top_per_group_applies_limit_before_shuffle(spark, plan_of, count):
    plan = plan_of(top_per_group(spark.range(1_000_000), ["id % 2"], "id", count))
    assert f"row_number(), {count}, Partial" in plan


def test_fan_out_join_is_not_coalesced_into_one_partition(spark):
    single_key_df = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("id", "id div 300 AS key")
    )
    joined_df = salted_join(
        single_key_df,
        single_key_df.select("key"),
        ["key"],
        spread_by="id",
        rows_per_task=10,
        fan_out=True,
    )
    assert len(set(joined_df.selectExpr("spark_partition_id()").collect())) == 4


def test_scoring_reads_row_images_only_for_recent_updates(spark, sample_dir, plan_of):
    plan_nodes = plan_of(compute_scores(spark, sample_dir)).split("\n\n")
    (row_image_scan,) = [
        node for node in plan_nodes if re.search("ReadSchema.*new_value", node)
    ]
    assert "EqualTo(change_type,UPDATE)" in row_image_scan
    assert "GreaterThanOrEqual(detected_at,2024-06-07T00:00)" in row_image_scan


def test_score_table_shuffles_text_columns_once(spark, sample_dir, plan_of):
    plan_nodes = plan_of(compute_scores(spark, sample_dir, score=score_table)).split(
        "\n\n"
    )
    assert (
        sum(bool(re.match(r"\(\d+\) Exchange\n.*hours#", node)) for node in plan_nodes)
        == 1
    )


def test_popularity_score_does_not_scan_cdc_events(spark, sample_dir, plan_of):
    assert "cdc_events" not in plan_of(
        get_all_jobs()["popularity_score"](spark, sample_dir)
    )


def test_optimizer_does_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    parsed_df = read_responses(spark, sample_dir)
    baseline_count = plan_of(parsed_df).count("from_json")
    assert plan_of(build_snapshots(parsed_df)).count("from_json") == baseline_count
    assert plan_of(rejected_responses(parsed_df)).count("from_json") <= baseline_count
    assert plan_of(compute_scores(spark, sample_dir)).count("from_json") == 2
