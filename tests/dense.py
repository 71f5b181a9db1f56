"""In-memory NumPy reference implementations for validating the distributed encoders, models and metrics."""

from functools import cache

import numpy as np
import pandas as pd

from tests.helpers import run_statement

CLASSES = np.array(["Aggro", "Midrange", "Control"])
CATEGORIES = ("dominant_type", "main_tribe")
PROBABILITIES = ["p_aggro", "p_midrange", "p_control"]


@cache
def feature_frame(input_dir):
    return (
        pd.DataFrame(run_statement(input_dir, "deck_feature_frame"))
        .set_index("deck_id")
        .sort_index()
    )


def collect_by_deck(df):
    pdf = df.toPandas().set_index("deck_id").sort_index()
    assert pdf.index.is_unique
    return pdf


def numbers(decks):
    return decks.filter(regex="^(avg_cmc|cmc_|color_)")


def encode(decks, train_decks=None, polynomial=False):
    train_decks = decks if train_decks is None else train_decks

    def build_terms(pdf):
        values = numbers(pdf).to_numpy(float)
        left, right = np.triu_indices(values.shape[1])
        return (
            np.hstack([values, values[:, left] * values[:, right]])
            if polynomial
            else values
        )

    one_hot = [
        decks[name] == value
        for name in CATEGORIES
        for value in sorted(set(train_decks[name]))
    ]
    std = np.where(
        np.ptp(build_terms(train_decks), axis=0) > 0,
        build_terms(train_decks).std(axis=0),
        1,
    )
    return np.column_stack(
        [*one_hot, (build_terms(decks) - build_terms(train_decks).mean(axis=0)) / std]
    )


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(vectors, labels):
    """Return the optimal (weights, intercepts), using accelerated gradient descent with a fixed Hessian bound."""
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    one_hot = np.asarray(labels)[:, None] == CLASSES
    penalty = np.diag(np.append(np.ones(vectors.shape[1]), 0))
    preconditioner = np.linalg.inv(inputs.T @ inputs / 2 + penalty)
    weights = lookahead = np.zeros((inputs.shape[1], len(CLASSES)))
    for _ in range(1500):
        new_weights = lookahead - preconditioner @ (
            inputs.T @ (softmax(inputs @ lookahead) - one_hot) + penalty @ lookahead
        )
        weights, lookahead = new_weights, new_weights + 0.97 * (new_weights - weights)
    return weights[:-1], weights[-1]


def ridge(vectors, targets, penalty=1.0):
    centered = vectors - vectors.mean(axis=0)
    weights = np.linalg.solve(
        centered.T @ centered + penalty * np.eye(vectors.shape[1]), centered.T @ targets
    )
    return weights, targets.mean() - vectors.mean(axis=0) @ weights


def pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - vector, axis=1) for vector in left])


def nearest(distances, k):
    """Return the column indices of each row's k smallest distances, breaking ties by lowest index."""
    return np.argsort(distances.round(9), axis=1, kind="stable")[:, :k]


def macro_f1(labels, predictions):
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    class_masks = [
        (labels == name, predictions == name) for name in {*labels, *predictions}
    ]
    return np.mean(
        [
            2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for y_true, y_pred in class_masks
        ]
    )


def silhouettes(vectors, labels):
    labels, scores = np.asarray(labels), []
    cluster_masks = {label: labels == label for label in set(labels)}
    for distances, cluster in zip(pairwise_distances(vectors, vectors), labels):
        num_other_members = cluster_masks[cluster].sum() - 1
        intra_dist = distances[cluster_masks[cluster]].sum() / max(num_other_members, 1)
        inter_dist = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != cluster
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_other_members and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def kmeans_inertia(vectors, k, num_inits=10):
    rng = np.random.default_rng(7)
    best_inertia = np.inf
    for _ in range(num_inits):
        centers = vectors[rng.integers(len(vectors), size=1)]
        while len(centers) < k:
            sq_distances = pairwise_distances(centers, vectors).min(axis=0) ** 2
            centers = np.vstack(
                [
                    centers,
                    vectors[
                        rng.choice(len(vectors), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(50):
            assignments = (vectors @ centers.T - (centers**2).sum(axis=1) / 2).argmax(
                axis=1
            )
            centers = np.array(
                [
                    vectors[assignments == index].mean(axis=0)
                    for index in np.unique(assignments)
                ]
            )
        best_inertia = min(
            best_inertia, (pairwise_distances(centers, vectors).min(axis=0) ** 2).sum()
        )
    return best_inertia


def forest(vectors, labels, test_vectors, num_trees=30):
    """Fit an unpruned Gini random forest and return class probabilities for `test_vectors` and feature importances."""
    rng = np.random.default_rng(0)
    one_hot = np.asarray(labels)[:, None] == CLASSES
    probabilities = np.zeros((len(test_vectors), len(CLASSES)))
    importances = np.zeros((num_trees, vectors.shape[1]))

    def weighted_gini(counts):
        return counts.sum(axis=-1) - np.square(counts).sum(axis=-1) / counts.sum(
            axis=-1
        )

    def find_best_split(train_idx, feature):
        values = np.sort(vectors[train_idx, feature])
        counts = one_hot[train_idx[vectors[train_idx, feature].argsort()]].cumsum(
            axis=0
        )
        gains = (
            weighted_gini(counts[-1])
            - weighted_gini(counts[:-1])
            - weighted_gini(counts[-1] - counts[:-1])
        )
        split_idx = np.where(np.diff(values) > 0, gains, -1).argmax()
        return gains[split_idx], feature, values[split_idx : split_idx + 2].mean()

    def grow_tree(tree, train_idx, test_idx):
        nonconstant_features = np.flatnonzero(np.ptp(vectors[train_idx], axis=0))
        if not len(nonconstant_features) or not weighted_gini(
            one_hot[train_idx].sum(axis=0)
        ):
            probabilities[test_idx] += one_hot[train_idx].mean(axis=0) / num_trees
            return
        sampled_features = rng.permutation(nonconstant_features)[
            : int(vectors.shape[1] ** 0.5)
        ]
        gain, feature, threshold = max(
            find_best_split(train_idx, feature) for feature in sampled_features
        )
        importances[tree, feature] += gain
        for compare in (np.less_equal, np.greater):
            grow_tree(
                tree,
                train_idx[compare(vectors[train_idx, feature], threshold)],
                test_idx[compare(test_vectors[test_idx, feature], threshold)],
            )

    for tree in range(num_trees):
        grow_tree(
            tree,
            rng.integers(len(vectors), size=len(vectors)),
            np.arange(len(test_vectors)),
        )
    return probabilities, (importances / importances.sum(axis=1, keepdims=True)).mean(
        axis=0
    )


def kernel_svm_margins(vectors, labels, test_vectors, cost=3.0):
    """Return one-vs-rest SVM margins using the exact RBF kernel and hinge loss, fitted by dual coordinate ascent."""

    def rbf_kernel(rows):
        return (
            np.exp(
                -(pairwise_distances(rows, vectors) ** 2)
                / (vectors.shape[1] * vectors.var())
            )
            + 1
        )

    signs = np.where(np.asarray(labels)[:, None] == CLASSES, 1.0, -1.0)
    gram = rbf_kernel(vectors)
    duals = np.zeros(signs.shape)
    for row in np.tile(np.arange(len(vectors)), 200):
        gradient = 1 - signs[row] * (gram[row] @ (duals * signs))
        duals[row] = (duals[row] + gradient / gram[row, row]).clip(0, cost)
    return rbf_kernel(test_vectors) @ (duals * signs)
