"""Convert Spark ML trees to SQL expressions that can score array elements without an explode and regroup."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.ml.regression import DecisionTreeRegressionModel

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def tree_sql(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
    features: Sequence[str],
) -> str:
    """Build SQL for a tree's prediction, given a SQL expression for each feature. Features must be continuous."""
    lines = iter(tree.toDebugString.splitlines()[1:])

    def parse_node() -> str:
        line = next(lines)
        if not (split := _SPLIT.search(line)):
            return f"{line.split()[-1]}D"
        left_sql = parse_node()
        _ = next(lines)
        right_sql = parse_node()
        return f"if({features[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"

    return parse_node()


def boosted_probability_sql(
    model: GBTClassificationModel, features: Sequence[str]
) -> str:
    """Build SQL for a gradient-boosted model's positive-class probability."""
    terms = (
        f"{weight}D * {tree_sql(tree, features)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"
