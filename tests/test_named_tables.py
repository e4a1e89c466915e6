"""Tests for scoring tables registered in the Spark catalog."""

from platerank.functions.times import DEFAULT_NOW
from platerank.plans.named_tables import catalog_scores, score_named_tables
from platerank.sources.schemas import EVENTS, PLACES
from tests.support import (
    assert_matches_sql,
    make_event,
    make_df,
    place,
    collect_sorted_rows,
)


def test_catalog_scores_match_sql(spark, odd_dir, tmp_path):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    catalog_scores(spark, odd_dir, f"{tmp_path}/with space", database="published")
    assert_matches_sql(
        spark.table("published.mart_restaurant_scores"), odd_dir, "restaurant_scores"
    )


def test_new_session_resolves_table_name_to_latest_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE guide LOCATION '{tmp_path}/database'")
    make_df(spark, EVENTS, [make_event("1", "a", "2024-07-01")]).write.saveAsTable(
        "guide.log"
    )
    for rating in (3.0, 4.5):
        row = place(
            "a", name="Inn", rating=rating, review_count=9, neighborhood="North"
        )
        make_df(spark, PLACES, [row]).write.saveAsTable(
            "guide.places", mode="overwrite"
        )
        score_named_tables(
            spark, "guide.places", "guide.log", str(tmp_path), "guide", DEFAULT_NOW
        )

        reader_session = spark.newSession()
        assert collect_sorted_rows(
            reader_session.table("guide.mart_restaurant_scores"), "rating_score"
        ) == [(2 * rating,)]
        assert (
            collect_sorted_rows(reader_session.table("guide.quality_report"), "passed")
            == [(True,)] * 19
        )
