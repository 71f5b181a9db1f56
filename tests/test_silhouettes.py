import numpy as np
import pytest
from pyspark.sql import functions as F

from deckloom.ml import silhouette
from tests import dense


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([(4, 1.0), (4, 3.0)], [(4.0, None, None, None)] * 2),
        (
            [(4, 1.0), (4, 1.0), (9, 3.0)],
            [(0.0, 9, 4.0, 1.0)] * 2 + [(None, 4, 4.0, 0.0)],
        ),
        (
            [(0, 0.1)] * 3 + [(1, 0.1)] * 2,
            [(0.0, 1, 0.0, 0.0)] * 3 + [(0.0, 0, 0.0, 0.0)] * 2,
        ),
    ],
)
def test_squared_silhouettes_handle_empty_input_and_degenerate_clusters(
    spark, points, expected
):
    df = spark.createDataFrame(points, "cluster int, x double").coalesce(1)
    assert (
        silhouette.with_squared_silhouettes(df, F.array("x"), "cluster")
        .drop(*df.columns)
        .collect()
        == expected
    )
