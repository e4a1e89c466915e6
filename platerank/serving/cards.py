"""Display-ready place cards that a front end can render without further computation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores
from platerank.serving.choices import CATEGORIES

DEFAULT_PHOTO_BASE = "https://photos.example/v1"
PHOTO_HEIGHT_PX = 400


def build_place_cards(
    scores: DataFrame, photo_base: str = DEFAULT_PHOTO_BASE, lead: Sequence[str] = ()
) -> DataFrame:
    """Return the ``lead`` columns followed by the card columns for each row.

    The client adds its own API key to the photo link.
    """
    price_label_sql = "if(price_level BETWEEN 1 AND 4, repeat('$', price_level), 'N/A')"
    badges_sql = ", ".join(f"if({c.flag}, '{c.badge}', NULL)" for c in CATEGORIES)
    return scores.withColumn("photo_base", lit(photo_base)).selectExpr(
        *lead,
        "place_id",
        "name",
        f"{price_label_sql} AS price_label",
        f"concat_ws(' · ', string(rating), review_count || ' reviews', {price_label_sql}) AS summary",
        "concat_ws(' · ', nullif(neighborhood, ''), nullif(address, '')) AS location",
        "nullif(website, '') AS website",
        f"""concat(photo_base, '/', nullif(photo_url, ''), '/media?maxHeightPx={PHOTO_HEIGHT_PX}')
            AS photo_link""",
        f"array_compact(array({badges_sql})) AS badges",
        *(
            f"least(coalesce({name}_score, 0) / 10, 1) AS {name}_fraction"
            for name in ("rating", "popularity", "hidden_gem")
        ),
    )


@job
def restaurant_cards(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    photo_base: str = DEFAULT_PHOTO_BASE,
) -> DataFrame:
    """Build a card for every scored place: labels, badges, links and score bars."""
    return build_place_cards(compute_scores(spark, data_dir, now), photo_base)
