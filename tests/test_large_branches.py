"""End-to-end tests of the code paths taken only for large or skewed data."""

import pytest

from platerank.catalog import get_all_jobs
from platerank.changes import audit, history
from platerank.operators.components import connected_components
from platerank.search import coverage
from platerank.serving import recommend
from tests.support import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize(
    ("module", "name"), [(audit, "log_chain_audit"), (history, "place_history")]
)
def test_hot_key_path_matches_sql(spark, odd_dir, monkeypatch, module, name):
    monkeypatch.setattr(module, "has_hot_key", lambda *_: True)
    assert_matches_sql(get_all_jobs()[name](spark, odd_dir), odd_dir, name)


def test_distributed_graph_contraction_matches_single_task(
    spark, sample_dir, monkeypatch
):
    single_task_rows = collect_sorted_rows(coverage.search_zones(spark, sample_dir))
    monkeypatch.setattr(
        coverage, "connected_components", lambda edges: connected_components(edges, 0)
    )
    assert (
        collect_sorted_rows(coverage.search_zones(spark, sample_dir))
        == single_task_rows
    )


@pytest.mark.parametrize("name", ["recommendations", "unanswered_requests"])
def test_matches_sql_without_broadcast_or_inline_patterns(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(recommend, "_MAX_BROADCAST_QUESTIONS", 0)
    monkeypatch.setattr(recommend, "MAX_INLINE_PATTERNS", 0)
    assert_matches_sql(get_all_jobs()[name](spark, odd_dir), odd_dir, name)
