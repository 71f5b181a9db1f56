"""Summarize and profile deck clusters. Each report uses a single aggregation to reduce to one row per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckloom.operators.labels import CLASSES
from deckloom.operators.stats import NUMERIC_FEATURES


def summarize_clusters(decks: DataFrame) -> DataFrame:
    """Compute each cluster's size and its `label` distribution, purity and entropy (null if no deck is labelled)."""
    share_cols = [f"share_{name.lower()}" for name in CLASSES]
    cluster_stats = decks.groupBy("cluster").agg(
        F.expr("count(*) AS size_total"),
        F.expr("count(label) AS size_labeled"),
        F.expr("count_if(label IS NULL) AS size_unlabeled"),
        *(
            F.expr(f"try_divide(count_if(label = '{name}'), count(label)) AS {share}")
            for name, share in zip(CLASSES, share_cols)
        ),
    )
    entropy = " + ".join(
        f"IF({share} = 0, 0D, {share} * log2(1 / {share}))" for share in share_cols
    )
    return cluster_stats.selectExpr(
        "*", f"greatest({', '.join(share_cols)}) AS purity", f"{entropy} AS entropy"
    )


def profile_clusters(decks: DataFrame) -> DataFrame:
    """Compute the mean of each numeric feature per cluster, both raw and min-max scaled across clusters."""
    # Averaging a constant can introduce floating-point error, which min-max scaling would amplify to the full range.
    means = (
        F.expr(f"IF(min({name}) = max({name}), min({name}), avg({name})) AS {name}")
        for name in NUMERIC_FEATURES
    )
    cluster_means = decks.groupBy("cluster").agg(F.expr("count(*) AS decks"), *means)
    unpivoted = cluster_means.unpivot(
        ["cluster", "decks"], list(NUMERIC_FEATURES), "feature", "mean_value"
    )
    min_mean, max_mean = (
        agg_fn("mean_value").over(Window.partitionBy("feature"))
        for agg_fn in (F.min, F.max)
    )
    scaled = F.try_divide(F.col("mean_value") - min_mean, max_mean - min_mean)
    return unpivoted.select(
        "cluster", "feature", "decks", "mean_value", scaled.alias("scaled_value")
    )
