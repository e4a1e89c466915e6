"""Naive Bayes classifier with leave-one-out prediction.

The model is a table of counts, so each row's own contribution can be subtracted at scoring time.
This yields a held-out prediction for every row in a single pass, with no random train/test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platerank.operators.sequence import number_rows
from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

# Pseudo-count used to smooth each feature's counts toward the class priors.
SMOOTHING = 8

# Log-likelihoods are summed as fixed-point integers so the result is independent of row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_held_out(examples: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Return each row's most likely label as ``predicted``, using leave-one-out counts.

    ``examples`` has an ``id``, distinct string ``features`` and distinct ``labels``. A row may have
    zero or more labels, and the number of classes is unbounded. Ties go to the smallest label.
    A row is omitted if no other row has a label.

    Each row is scored only against labels that co-occur with one of its features. Of the remaining
    labels only the most frequent could win, so enough top labels are added to include that one.
    """
    labeled = examples.selectExpr("features", "explode(labels) AS label")
    class_sizes = labeled.groupBy("label").agg(expr("count(*) AS size"))
    classes = materialize(number_rows(class_sizes, ["-size", "label"], "rank"))
    total = classes.selectExpr("coalesce(sum(size), 0)").first()[0]

    grouped = labeled.selectExpr("label", "explode(features) AS feature").groupBy(
        "label", "feature"
    )
    model = materialize(
        salted_join(
            grouped.count(), classes.drop("rank"), ["label"], spread_by="feature"
        )
        .selectExpr("*", "0L AS rank")
        .unionByName(classes.selectExpr("*", "'' AS feature", "0L AS count"))
    )
    join_keys_sql = """inline(concat(
        transform(coalesce(features, array()), f -> named_struct('feature', f, 'rank', 0L)),
        transform(sequence(1L, size(labels) + 1), r -> named_struct('feature', '', 'rank', r))))"""
    # If the model is small enough to broadcast, this is the only shuffle of the examples.
    exploded = examples.repartition("id").selectExpr("id", "labels", join_keys_sql)
    log_likelihood = f"sum(bigint({_FIXED_POINT_SCALE} * log1p(greatest(count - own, 0) / prior / {smoothing})))"
    return (
        salted_join(exploded, model, ["feature", "rank"], spread_by="id")
        .selectExpr("*", "int(array_contains(labels, label)) AS own")
        .filter("size > own")
        .selectExpr("*", f"(size - own) / ({total} - size(labels)) AS prior")
        .groupBy("id", "label", "prior")
        .agg(
            expr(f"{log_likelihood} + bigint({_FIXED_POINT_SCALE} * ln(prior)) AS odds")
        )
        .groupBy("id")
        .agg(expr("min(struct(-odds, label)).label AS predicted"))
    )
