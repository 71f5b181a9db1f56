import numpy as np
import pytest
from deckloom.ml.network import Network, TrainingConfig, TrainingRun
from tests import dense
from tests.helpers import rows_of


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = {"features": rng.normal(size=(9, 4)), "target": rng.integers(3, size=9)}
    initial_model = Network.initial((4, 5, 6, 3), seed=1)
    parameters = initial_model.parameters.astype(float)

    def compute_loss(delta):
        return Network(initial_model.sizes, parameters + delta).evaluate(batch)[0] / 9

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        Network(initial_model.sizes, parameters).gradient(batch),
        numerical_gradient,
        atol=1e-7,
    )


def test_early_stopping_triggers_without_strict_improvement():
    run = TrainingRun(TrainingConfig(patience=2), best="untrained")
    for epoch, f1 in enumerate([0.5, 0.7, 0.7, 0.6]):
        assert not run.is_finished
        metrics = {"loss": 1.0, "accuracy": f1, "f1": f1}
        run.record(f"weights {epoch}", metrics, metrics)
    assert run.is_finished and (run.best, run.best_epoch) == ("weights 1", 1)
