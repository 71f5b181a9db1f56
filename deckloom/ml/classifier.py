"""Archetype classifier: a Spark ML pipeline of custom feature stages, a deck encoder and a model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession

from deckloom.ml.encoding import Encoding
from deckloom.ml.forest import Forest
from deckloom.ml.linear import Logistic
from deckloom.ml.models import Scorer
from deckloom.ml.stages import (
    PROBABILITY_COLUMNS,
    ArchetypeModel,
    BoostingEstimator,
    DeckEncoder,
    DeckEncoderModel,
    ForestEstimator,
    KernelEstimator,
    LogisticEstimator,
)
from deckloom.operators.splits import stratified_sample

# Maps each model type to its estimator class and encoder options.
MODEL_TYPES = {
    "LogReg": (LogisticEstimator, {}),
    "LogReg+Poly": (LogisticEstimator, {"polynomial": True}),
    "RandomForest": (ForestEstimator, {"standardize": False}),
    "HistGB": (BoostingEstimator, {"standardize": False}),
    "SVC-RBF": (KernelEstimator, {}),
}
_MODEL_TYPE_BY_SCORER = {
    "Logistic": "LogReg",
    "Forest": "RandomForest",
    "BoostedTrees": "HistGB",
    "KernelSvm": "SVC-RBF",
}


def build_pipeline(
    kind: str,
    feature_steps: Sequence[Estimator | Transformer] = (),
    feature_columns: Sequence[str] = (),
    **options: Any,
) -> Pipeline:
    """Build an unfitted pipeline for the model type `kind`. `options` are passed to its estimator as params.

    The `feature_steps` run first, and the `feature_columns` they produce are appended to the encoded vector.
    """
    estimator_cls, encoder_options = MODEL_TYPES[kind]
    encoder = DeckEncoder(inputCols=list(feature_columns), **encoder_options)
    return Pipeline(stages=[*feature_steps, encoder, estimator_cls(**options)])


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline from `build_pipeline`, saved as a plain `PipelineModel`."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls,
        kind: str,
        decks: DataFrame,
        max_training_decks: int | None = None,
        **options: Any,
    ) -> Classifier:
        """Fit a pipeline on materialized, labelled decks, using a stratified sample if `max_training_decks` is set."""
        if max_training_decks:
            decks = stratified_sample(decks, "label", max_training_decks)
        return cls(build_pipeline(kind, **options).fit(decks))

    @classmethod
    def of(cls, encoding: Encoding, scorer: Scorer) -> Classifier:
        """Build a classifier from an encoding and a scorer that were already fitted on all classes."""
        return cls(PipelineModel([DeckEncoderModel(encoding), ArchetypeModel(scorer)]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        self.fitted.write().session(spark).save(path)

    @property
    def encoding(self) -> Encoding:
        return self.fitted.stages[-2].encoding

    @property
    def model(self) -> Scorer:
        return self.fitted.stages[-1].scorer

    @property
    def kind(self) -> str:
        name = type(self.model).__name__
        is_polynomial = len(self.encoding.terms[-1]) > 1
        return _MODEL_TYPE_BY_SCORER.get(name, name) + "+Poly" * is_polynomial

    @property
    def is_trained(self) -> bool:
        """False if the training set had no labelled decks, in which case predictions are meaningless."""
        return self.encoding.decks > 0

    def predict(self, decks: DataFrame, *columns: Column | str) -> DataFrame:
        """Score decks and return the given input or feature-step columns, `predicted` and any `PROBABILITY_COLUMNS`."""
        scored_df = self.fitted.transform(decks)
        return scored_df.select(
            *columns,
            "predicted",
            *(name for name in PROBABILITY_COLUMNS if name in scored_df.columns),
        )

    def top_features(self, top_n: int) -> list[tuple[int, str, float]]:
        """Return (rank, feature, weight) for the most important encoded features; empty if there are no importances."""
        if len(self.fitted.stages[-1].getOrDefault("classes")) < 2 or not isinstance(
            self.model, (Logistic, Forest)
        ):
            return []
        return self.encoding.heaviest(
            self.model.importances(len(self.encoding.names)), top_n
        )
