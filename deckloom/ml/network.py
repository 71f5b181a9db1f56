"""A distributed feed-forward ReLU classifier with early stopping.

Spark ML's multilayer perceptron does not support ReLU, Adam or weight decay. Here each epoch is one Spark pass: every
shard runs mini-batch gradient descent on its own rows from the shared weights, and the parameters are averaged
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010). The same pass
evaluates the previous epoch's weights and is shared by all networks that are still training.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, shuffle_key
from deckloom.ml.arrays import (
    MAX_SHARD_ROWS,
    PARTIALS_PER_TASK,
    Block,
    sum_partials,
    as_blocks,
    concatenate_blocks,
    log_softmax,
    row_slices,
    take,
)
from deckloom.ml.metrics import macro_scores
from deckloom.ml.models import ArrayModel
from deckloom.ml.sparse import SparseRows

_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. `optimizer` is 'adam' or 'sgd' (with momentum).

    Each shard holds up to roughly `shard_decks` training decks, processed in mini-batches of `batch_size`. Results
    depend only on the config and the data, not on the cluster.
    """

    hidden: tuple[int, ...] = (64, 32)
    optimizer: str = "adam"
    learning_rate: float = 1e-3
    weight_decay: float = 1e-4
    batch_size: int = 64
    max_epochs: int = 31
    patience: int = 10
    seed: int = DEFAULT_SEED
    shard_decks: int = 16_384

    def __post_init__(self) -> None:
        if self.optimizer not in ("adam", "sgd"):
            raise ValueError(f"unknown optimizer {self.optimizer!r}")

    @property
    def shape(self) -> str:
        return "-".join(map(str, self.hidden))


@dataclass(frozen=True)
class Network(ArrayModel):
    """A network stored as its layer sizes (including input and output) and a flat array of weights and biases."""

    sizes: np.ndarray
    parameters: np.ndarray

    @classmethod
    def initial(cls, sizes: Sequence[int], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(sizes)
        ]
        return cls(np.array(sizes), np.concatenate(layers).astype(np.float32))

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the class probabilities."""
        return np.exp(log_softmax(self._activations(features.dense())[-1]))

    def evaluate(self, block: Block) -> tuple[float, np.ndarray]:
        """Return the total cross-entropy and confusion matrix for a block with `features` and `target`."""
        log_probs = log_softmax(self._activations(block["features"])[-1])
        targets = block["target"]
        num_classes = self.sizes[-1]
        counts = np.bincount(
            targets * num_classes + log_probs.argmax(axis=1), minlength=num_classes**2
        )
        return -log_probs[np.arange(len(targets)), targets].sum(), counts.reshape(
            num_classes, num_classes
        )

    def gradient(self, batch: Block) -> np.ndarray:
        """Return the gradient of the batch's mean cross-entropy, in the same layout as `parameters`."""
        *inputs, logits = self._activations(batch["features"])
        delta = np.exp(log_softmax(logits))
        delta[np.arange(len(delta)), batch["target"]] -= 1
        delta /= len(delta)
        gradients = []
        for depth, layer in reversed(list(enumerate(self._layers()))):
            gradients[:0] = [(inputs[depth].T @ delta).ravel(), delta.sum(axis=0)]
            if depth > 0:
                delta = (delta @ layer[:-1].T) * (inputs[depth] > 0)
        return np.concatenate(gradients)

    def _layers(self) -> list[np.ndarray]:
        """Return a view of each layer's weight matrix, with the biases in the last row."""
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.sizes.tolist()):
            layers.append(
                self.parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
                    fan_in + 1, fan_out
                )
            )
            offset += layers[-1].size
        return layers

    def _activations(self, features: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, output_layer = self._layers()
        activations = [features]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]


class EpochMetrics(NamedTuple):
    epoch: int
    train_loss: float
    train_accuracy: float
    val_loss: float
    val_accuracy: float
    val_f1: float


@dataclass
class TrainingRun:
    """One network's training history and the weights from its best epoch."""

    recipe: TrainingConfig
    best: Network
    best_epoch: int = 0
    curve: list[EpochMetrics] = field(default_factory=list)

    @property
    def is_finished(self) -> bool:
        return len(self.curve) >= min(
            self.recipe.max_epochs, self.best_epoch + 1 + self.recipe.patience
        )

    def record(
        self, network: Network, train: dict[str, float], val: dict[str, float]
    ) -> None:
        """Record an epoch's metrics. Replace the best epoch only if validation macro-F1 strictly improves."""
        metrics = EpochMetrics(
            len(self.curve),
            train["loss"],
            train["accuracy"],
            val["loss"],
            val["accuracy"],
            val["f1"],
        )
        logger.info("%s %s: %s", self.recipe.shape, self.recipe.optimizer, metrics)
        if not self.curve or metrics.val_f1 > self.curve[self.best_epoch].val_f1:
            self.best, self.best_epoch = network, metrics.epoch
        self.curve.append(metrics)


class _OptimizerState(NamedTuple):
    """Parameters, exponentially decayed sums of gradients and squared gradients, and the step count."""

    parameters: np.ndarray
    velocity: np.ndarray
    squares: np.ndarray
    steps: float

    @classmethod
    def at(cls, network: Network) -> _OptimizerState:
        return cls(
            network.parameters,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
            0,
        )

    def after(self, gradient: np.ndarray, config: TrainingConfig) -> _OptimizerState:
        gradient = gradient + config.weight_decay * self.parameters
        velocity = _BETA1 * self.velocity + gradient
        steps = self.steps + 1
        if config.optimizer == "sgd":
            return _OptimizerState(
                self.parameters - config.learning_rate * velocity,
                velocity,
                self.squares,
                steps,
            )
        squares = _BETA2 * self.squares + gradient * gradient
        step_size = config.learning_rate * _bias_correction(_BETA1, steps)
        scale = np.sqrt(squares * _bias_correction(_BETA2, steps)) + _EPSILON
        return _OptimizerState(
            self.parameters - step_size * velocity / scale, velocity, squares, steps
        )


def assign_shards(decks: DataFrame, num_train_rows: int, shard_size: int) -> DataFrame:
    """Add a `shard` column, repartition into contiguous shard ranges and sort independently of the input order.

    Each shard's result is as large as all networks combined, so tasks pre-aggregate their shards' results locally.
    """
    num_shards = max(1, -(-num_train_rows // shard_size))
    sort_key = shuffle_key(DEFAULT_SEED, "shard", "deck_id")
    shards_per_task = max(
        1, min(-(-num_shards // PARTIALS_PER_TASK), MAX_SHARD_ROWS // shard_size)
    )
    sharded_df = decks.withColumn("shard", F.pmod(F.hash(sort_key), F.lit(num_shards)))
    sharded_df = sharded_df.repartitionById(
        -(-num_shards // shards_per_task), F.expr(f"int(shard DIV {shards_per_task})")
    )
    return sharded_df.sortWithinPartitions("shard", sort_key)


def train(
    df: DataFrame,
    num_features: int,
    num_classes: int,
    configs: Sequence[TrainingConfig],
) -> list[TrainingRun]:
    """Train one network per config on `features` and `target`, validating on rows where `is_train` is false.

    Uses the `shard` column from `assign_shards`. If it is missing, each partition is treated as one shard.
    """
    runs = [
        TrainingRun(
            config,
            Network.initial((num_features, *config.hidden, num_classes), config.seed),
        )
        for config in configs
    ]
    active = [(run, _OptimizerState.at(run.best)) for run in runs]
    with as_blocks(df) as blocks:
        epoch = 0
        while active:
            work = [(run.recipe, run.best.sizes, state) for run, state in active]
            num_train_rows, results = blocks.conclude_shards(
                partial(_run_partition_epoch, work, epoch), tuple
            ) or (0, ())
            still_active = []
            for (run, state), (train_stats, val_stats, weighted_sums) in zip(
                active, results
            ):
                if epoch > 0:
                    network = Network(run.best.sizes, state.parameters)
                    run.record(
                        network,
                        summarize_metrics(*train_stats),
                        summarize_metrics(*val_stats),
                    )
                if not run.is_finished:
                    mean_state = (
                        _OptimizerState(
                            *(value / num_train_rows for value in weighted_sums)
                        )
                        if num_train_rows
                        else state
                    )
                    still_active.append((run, mean_state))
            active, epoch = still_active, epoch + 1
    return runs


def evaluate(
    df: DataFrame, networks: Sequence[Network]
) -> Sequence[tuple[float, np.ndarray]]:
    """Compute each network's total cross-entropy and confusion matrix in one pass. Return () for empty input."""
    with as_blocks(df) as blocks:
        return (
            blocks.sum(
                lambda block: tuple(network.evaluate(block) for network in networks)
            )
            or ()
        )


def summarize_metrics(
    total_loss: float, confusion_matrix: np.ndarray
) -> dict[str, float]:
    return {
        "loss": float(total_loss / max(confusion_matrix.sum(), 1)),
        **macro_scores(confusion_matrix),
    }


def _run_partition_epoch(
    work: Sequence[tuple[TrainingConfig, np.ndarray, _OptimizerState]],
    epoch: int,
    blocks: Iterator[Block],
) -> tuple[int, tuple] | None:
    def split_by_shard() -> Iterator[tuple[int, Block]]:
        for block in blocks:
            shard_ids, starts = np.unique(block.get("shard", [0]), return_index=True)
            for shard_id, start, end in zip(shard_ids, starts, [*starts[1:], None]):
                yield shard_id, take(block, slice(start, end))

    shards = (
        concatenate_blocks([block for _, block in group])
        for _, group in groupby(split_by_shard(), lambda pair: pair[0])
    )
    return sum_partials(_run_shard_epoch(work, epoch, shard) for shard in shards)


def _run_shard_epoch(
    work: Sequence[tuple[TrainingConfig, np.ndarray, _OptimizerState]],
    epoch: int,
    shard: Block,
) -> tuple[int, tuple]:
    """Evaluate each network on a shard, then train it for one epoch. Weight the new state by the training row count."""
    train_block = take(shard, shard["is_train"])
    val_block = take(shard, ~shard["is_train"])
    num_train_rows = len(train_block["target"])
    results = []
    for config, sizes, state in work:
        network = Network(sizes, state.parameters)
        shuffled = take(
            train_block,
            np.random.default_rng([config.seed, epoch]).permutation(num_train_rows),
        )
        shuffled["features"] = shuffled["features"].astype(np.float32)
        for batch in row_slices(num_train_rows, config.batch_size):
            state = state.after(
                Network(sizes, state.parameters).gradient(take(shuffled, batch)), config
            )
        weighted_state = tuple(value * num_train_rows for value in state)
        results.append(
            (network.evaluate(train_block), network.evaluate(val_block), weighted_state)
        )
    return num_train_rows, tuple(results)


def _bias_correction(decay: float, steps: float) -> float:
    """Return the factor that converts an exponentially decayed sum over `steps` steps to an unbiased mean."""
    return (1 - decay) / (1 - decay**steps)
