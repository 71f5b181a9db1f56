"""Spark ML stages for the deck encoder, classifiers and win-rate models, usable in any `Pipeline`.

All stages support Spark ML persistence. Fitted model data is stored as Parquet alongside the stage metadata.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from statistics import fmean
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED
from deckloom.ml.boosting import BOOSTING_STEPS, BoostedTrees
from deckloom.ml.encoding import FEATURES, Encoding
from deckloom.ml.forest import NUM_TREES, MAX_SUBTREE_ROWS, Forest
from deckloom.ml.linear import Logistic
from deckloom.ml.models import Scorer
from deckloom.ml.neighbors import nearest
from deckloom.ml.network import Network
from deckloom.ml.ridge import PENALTY, Ridge
from deckloom.ml.sparse import Examples
from deckloom.ml.svm import COST, NUM_FREQUENCIES, KernelSvm
from deckloom.ml.winrate import clip
from deckloom.operators.labels import CLASSES

PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)
RATE_BOUNDS = (0.0, 1.0)
NEIGHBORS = 11

_SCORERS = {
    scorer.__name__: scorer
    for scorer in (Logistic, Forest, BoostedTrees, KernelSvm, Network)
}


def _make_param(
    name: str, doc: str, type_converter: Any = TypeConverters.toInt
) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


def _get_vector_size(df: DataFrame, vector_col: str) -> int:
    metadata_size = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    return metadata_size or df.select(vector_col).first()[0].size


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept their params as keyword arguments."""

    _DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self._DEFAULTS)._set(**params)


class _FittedStage(_Stage):
    """Base class for stages that also persist fitted model data through `save_data` and `load_data`."""

    def write(self) -> DefaultParamsWriter:
        return _DataWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _DataReader(cls)


class _DataWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(self.sparkSession, f"{path}/data")


class _DataReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.load_data(self.sparkSession, f"{path}/data")
        return stage


class DeckEncoder(_Stage, Estimator, HasInputCols, HasOutputCol):
    """Fits an `Encoding`. Numeric or vector columns in `inputCols` are appended to the feature vector unchanged."""

    polynomial = _make_param(
        "polynomial",
        "add all squares and products of the numbers",
        TypeConverters.toBoolean,
    )
    standardize = _make_param(
        "standardize",
        "give the numbers mean 0 and deviation 1",
        TypeConverters.toBoolean,
    )
    _DEFAULTS: ClassVar = {
        "polynomial": False,
        "standardize": True,
        "inputCols": [],
        "outputCol": "features",
    }

    def _fit(self, dataset: DataFrame) -> DeckEncoderModel:
        options = {
            name: self.getOrDefault(name) for name in ("polynomial", "standardize")
        }
        return self._copyValues(DeckEncoderModel(Encoding.fit(dataset, **options)))


class DeckEncoderModel(_FittedStage, Model, HasInputCols, HasOutputCol):
    """Adds each deck's feature vector, in sparse format when that is more compact."""

    _DEFAULTS: ClassVar = {"inputCols": [], "outputCol": "features"}

    def __init__(self, encoding: Encoding | None = None, **params: Any) -> None:
        super().__init__(**params)
        self.encoding = encoding

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.encoding.save(spark, path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.encoding = Encoding.load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.assemble(dataset, self.getInputCols(), self.getOutputCol())


class ArchetypeModel(_FittedStage, Model, HasFeaturesCol, HasPredictionCol):
    """Adds the predicted class, plus `PROBABILITY_COLUMNS` unless the scorer only returns margins."""

    classes = _make_param(
        "classes",
        "the classes of the training decks, in the scores' order",
        TypeConverters.toListString,
    )
    scorerType = _make_param(
        "scorerType", "the name of the scorer's class", TypeConverters.toString
    )
    _DEFAULTS: ClassVar = {"predictionCol": "predicted", "classes": list(CLASSES)}

    def __init__(self, scorer: Scorer | None = None, **params: Any) -> None:
        super().__init__(scorerType=type(scorer).__name__, **params)
        self.scorer = scorer

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.scorer.save(spark, path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.scorer = _SCORERS[self.getOrDefault("scorerType")].load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault("classes")
        scores = F.col("_scores")
        best_position = F.array_position(scores, F.array_max(scores)).cast("int")
        output_cols = {
            self.getPredictionCol(): F.element_at(F.lit(classes), best_position)
        }
        if not isinstance(self.scorer, KernelSvm):
            probabilities = (
                scores[classes.index(name)] if name in classes else F.lit(0.0)
                for name in CLASSES
            )
            output_cols |= zip(PROBABILITY_COLUMNS, probabilities)
        return (
            self.scorer.with_scores(dataset, self.getFeaturesCol(), "_scores")
            .withColumns(output_cols)
            .drop("_scores")
        )


class ArchetypeEstimator(
    _Stage, Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol
):
    """Fits an archetype classifier on any vector column, skipping rows with a null or unknown label.

    With fewer than two classes, returns a constant model that predicts one class with probability 1.
    """

    _SCORER: ClassVar[type]

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(predictionCol="predicted")

    def _fit(self, dataset: DataFrame) -> ArchetypeModel:
        features_col = self.getFeaturesCol()
        label = F.col(self.getLabelCol())
        class_counts = dict(
            dataset.where(label.isin(*CLASSES)).groupBy(label).count().collect()
        )
        classes = [name for name in CLASSES if name in class_counts] or [CLASSES[0]]
        num_features = _get_vector_size(dataset, features_col)
        if len(classes) < 2:
            scorer = Logistic(np.zeros((1, num_features + 1)))
        else:
            target = (F.array_position(F.lit(classes), label) - 1).alias("target")
            train_df = dataset.where(label.isin(classes)).select(
                F.col(features_col).alias("features"), target
            )
            options = {name: self.getOrDefault(name) for name in self._DEFAULTS}
            scorer = self._SCORER.fit(
                Examples(
                    train_df, sum(class_counts.values()), num_features, len(classes)
                ),
                **options,
            )
        return self._copyValues(ArchetypeModel(scorer, classes=classes))


class LogisticEstimator(ArchetypeEstimator):
    """Multinomial logistic regression; see `Logistic`."""

    penalty = _make_param(
        "penalty",
        "the factor of half the sum of squared weights",
        TypeConverters.toFloat,
    )
    _SCORER, _DEFAULTS = Logistic, {"penalty": 1.0}


class ForestEstimator(ArchetypeEstimator):
    """A random forest; see `Forest`."""

    trees = _make_param("trees", "the number of trees")
    seed = _make_param("seed", "the seed of all random draws")
    subtree_rows = _make_param(
        "subtree_rows", "the most distinct rows that one task grows a subtree from"
    )
    _SCORER, _DEFAULTS = Forest, {
        "trees": NUM_TREES,
        "seed": DEFAULT_SEED,
        "subtree_rows": MAX_SUBTREE_ROWS,
    }


class BoostingEstimator(ArchetypeEstimator):
    """Gradient-boosted trees; see `BoostedTrees`."""

    steps = _make_param("steps", "the number of trees per class")
    seed = _make_param("seed", "the seed that draws the value ranges")
    _SCORER, _DEFAULTS = BoostedTrees, {"steps": BOOSTING_STEPS, "seed": DEFAULT_SEED}


class KernelEstimator(ArchetypeEstimator):
    """A Gaussian-kernel support vector machine; see `KernelSvm`."""

    cost = _make_param("cost", "the factor of the hinge loss", TypeConverters.toFloat)
    frequencies = _make_param(
        "frequencies", "the number of random frequencies that approximate the kernel"
    )
    seed = _make_param("seed", "the seed that draws the frequencies")
    _SCORER, _DEFAULTS = KernelSvm, {
        "cost": COST,
        "frequencies": NUM_FREQUENCIES,
        "seed": DEFAULT_SEED,
    }


class RidgeModel(_FittedStage, Model, HasFeaturesCol, HasPredictionCol):
    """Adds the predicted win rate, clipped to `RATE_BOUNDS`. Predictions are null if there was no training data."""

    _DEFAULTS: ClassVar = {"predictionCol": "predicted"}

    def __init__(self, ridge: Ridge | None = None, **params: Any) -> None:
        super().__init__(**params)
        self.ridge = ridge

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.ridge.save(spark, path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.ridge = Ridge.load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if np.isnan(self.ridge.weights).any():
            return dataset.withColumn(self.getPredictionCol(), F.expr("double(NULL)"))
        scored_df = self.ridge.with_scores(dataset, self.getFeaturesCol(), "_scores")
        return scored_df.withColumn(
            self.getPredictionCol(), clip(F.col("_scores")[0], *RATE_BOUNDS)
        ).drop("_scores")


class RidgeEstimator(_Stage, Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits a win-rate regression on any vector column, skipping unlabeled rows; see `Ridge`."""

    penalty = _make_param(
        "penalty", "the factor of the sum of squared weights", TypeConverters.toFloat
    )
    _DEFAULTS: ClassVar = {
        "penalty": PENALTY,
        "labelCol": "wr",
        "predictionCol": "predicted",
    }

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        return self.fit_each(dataset, [self.getLabelCol()])[0]

    def fit_each(
        self, dataset: DataFrame, label_cols: Sequence[str]
    ) -> list[RidgeModel]:
        """Fit one model per label column on rows with no missing labels. Feature vectors are computed only once."""
        features_col = self.getFeaturesCol()
        penalty = self.getOrDefault("penalty")
        target_cols = [f"target_{index}" for index in range(len(label_cols))]
        target_exprs = (
            F.col(label).cast("double").alias(target)
            for label, target in zip(label_cols, target_cols)
        )
        train_df = dataset.select(
            F.col(features_col).alias("features"), *target_exprs
        ).dropna(subset=target_cols)
        models = Ridge.fit_each(
            train_df, target_cols, _get_vector_size(dataset, features_col), penalty
        )
        return [self._copyValues(RidgeModel(ridge)) for ridge in models]


class _NeighborParams(HasPredictionCol):
    neighbors = _make_param(
        "neighbors", "the number of similar decks whose win rates are averaged"
    )


class NeighborModel(_FittedStage, Model, _NeighborParams):
    """Adds the inverse-distance-weighted mean win rate of each deck's k nearest neighbors. `deck_id` must be unique.

    Exact feature matches would have infinite weight, so if any exist, only they are averaged. The labeled training
    decks are the model data, and are saved and loaded as a table.
    """

    _DEFAULTS: ClassVar = {"neighbors": NEIGHBORS, "predictionCol": "predicted"}

    def __init__(
        self,
        encoding: Encoding | None = None,
        labeled_df: DataFrame | None = None,
        **params: Any,
    ) -> None:
        super().__init__(**params)
        self.encoding, self.rated = encoding, labeled_df

    def save_data(self, spark: SparkSession, path: str) -> None:
        self.encoding.save(spark, f"{path}/encoding")
        self.rated.write.parquet(f"{path}/decks")

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.encoding, self.rated = Encoding.load(
            spark, f"{path}/encoding"
        ), spark.read.parquet(f"{path}/decks")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = F.expr(
            """coalesce(avg(neighbor_wr) FILTER (WHERE distance = 0),
                        sum(try_divide(neighbor_wr, distance)) / sum(try_divide(1, distance)))"""
        )
        neighbors_df = nearest(
            dataset, self.rated, self.encoding, self.getOrDefault("neighbors")
        )
        predictions_df = neighbors_df.groupBy("deck_id").agg(
            clip(prediction, *RATE_BOUNDS).alias(self.getPredictionCol())
        )
        return dataset.drop(self.getPredictionCol()).join(
            predictions_df, "deck_id", "left"
        )


class NeighborEstimator(_Stage, Estimator, HasLabelCol, _NeighborParams):
    """Fits a k-nearest neighbors model by storing the labeled decks and an encoding for computing distances."""

    _DEFAULTS: ClassVar = {
        "neighbors": NEIGHBORS,
        "labelCol": "wr",
        "predictionCol": "predicted",
    }

    def _fit(self, dataset: DataFrame) -> NeighborModel:
        win_rate = F.col(self.getLabelCol()).cast("double").alias("neighbor_wr")
        labeled_df = dataset.select("deck_id", *FEATURES, win_rate).dropna(
            subset="neighbor_wr"
        )
        return self._copyValues(NeighborModel(Encoding.fit(labeled_df), labeled_df))


class MacroF1Evaluator(_Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes macro-F1 over all classes seen as a label or prediction. Returns 0 if no row has both.

    Spark ML's built-in 'f1' weights classes by support, which hides poor performance on minority classes.
    """

    _DEFAULTS: ClassVar = {"predictionCol": "predicted"}

    def _evaluate(self, dataset: DataFrame) -> float:
        pairs_df = dataset.select(self.getLabelCol(), self.getPredictionCol()).dropna()
        true_positives, occurrences = Counter(), Counter()
        for label, predicted, count in (
            pairs_df.groupBy(pairs_df.columns).count().collect()
        ):
            true_positives[label] += count * (label == predicted)
            occurrences[label] += count
            occurrences[predicted] += count
        return fmean(
            [2 * true_positives[name] / count for name, count in occurrences.items()]
            or [0.0]
        )
