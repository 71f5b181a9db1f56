"""Tests that win-rate study configurations share computation and sample game outcomes in batches."""

from pyspark.sql import functions as F

from deckloom.functions import draws
from tests.helpers import final_plan


def test_binomial_matches_per_trial_uniform_draws_without_sql_lambda(spark):
    probability_expr = "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 7 / 6 END AS chance"
    df = spark.range(-300, 300, numPartitions=1).selectExpr(
        "id", "nullif(int(abs(id)), 5) AS trials", probability_expr
    )

    def is_success(trial):
        return (trial > 0) & (draws.uniform(7, "wins", "id", trial) < F.col("chance"))

    samples_df = df.select(
        "id", draws.binomial(F.col("trials"), F.col("chance"), 7, "wins", "id")
    )
    assert (
        samples_df.collect()
        == df.select(
            "id", F.size(F.filter(F.sequence(F.lit(0), "trials"), is_success))
        ).collect()
    )
    assert "lambdafunction" not in final_plan(samples_df)
