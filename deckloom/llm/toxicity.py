"""Toxicity classifier chain: one sparse logistic model per category, using earlier models' probabilities as features.

Later models are trained on out-of-fold probabilities from the earlier ones. In-sample probabilities would leak the
labels, so the model would rely on them too heavily for new documents. Spark counts terms in a bounded sample and
selects the discriminative ones for each fit; only their densities are collected to solve for the weights.

A term is a word or a word prefix, so weights learned for one inflection generalize to unseen ones. Terms are
weighted by density, since one offensive word in a long report is a weaker signal than three in a short post.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckloom.functions.draws import DEFAULT_SEED, shuffle_key
from deckloom.llm.batches import (
    ASCII_SYMBOLS,
    to_list_array,
    flatten_to_numpy,
    matrix_to_list_array,
    tokenize_words,
    chunk_texts,
)
from deckloom.llm.corpus import bounded_sample, unpack_row, pack_row
from deckloom.operators.reuse import materialize

_CHUNK_BYTES = 2**22
_NUM_SHAPE_FEATURES = 3
_STEM_LENGTHS = range(3, 9)
# A term that occurs once in a text of this many words has density 1. Densities are quantized to keep sums exact.
_PARAGRAPH_WORDS = 100
_DENSITY_STEPS = 64
_TERM_STAT_COLUMNS = ("density", "holders")
# Ratio of L2 to L1 penalty. The L2 term keeps Newton steps finite when a word perfectly separates the classes.
_RIDGE_RATIO = 0.1

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses a hash-based sample of at most `max_training_documents` labelled documents. A term associated with
    a category is a candidate feature if its log-likelihood ratio reaches `min_evidence` in total and
    `min_evidence_per_text` per text containing it; the latter excludes stop words in large samples. An L1 penalty of
    strength `penalty` on the summed log loss then selects among the candidates. Fitting stops once no gradient
    component exceeds `tolerance` in magnitude, or with a warning after `max_steps`.
    """

    max_training_documents: int = 20_000
    folds: int = 3
    min_evidence: float = 6.0
    min_evidence_per_text: float = 0.01
    penalty: float = 0.1
    tolerance: float = 1e-3
    max_steps: int = 500
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class _Features:
    """Sparse (text index, term index, density) triples, plus the dense shape features of each text."""

    texts: np.ndarray
    terms: np.ndarray
    densities: np.ndarray
    shape: np.ndarray


@dataclass(frozen=True)
class CategoryModel:
    """One category's model, with weights for the terms and the dense features (shape, then earlier probabilities)."""

    term_weights: np.ndarray
    figure_weights: np.ndarray

    def probabilities(
        self, features: _Features, prev_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        weighted = self.term_weights[features.terms] * features.densities
        term_logits = np.bincount(features.texts, weighted, len(features.shape))
        return _sigmoid(
            term_logits
            + (
                np.column_stack([features.shape, *prev_probs]) * self.figure_weights
            ).sum(axis=1)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A shared vocabulary and the per-category models, in the order they are applied."""

    vocabulary: list[str]
    links: dict[str, CategoryModel]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a `p_<category>` column for each category, scoring each row's full text without a shuffle.

        Null text is scored as empty text. Rows are scored independently, so duplicates and nulls in other columns have
        no effect, and empty input gives empty output. Each text is tokenized in a single task regardless of length.
        Other columns are preserved unless their names collide with an output column.
        """
        scored_df = docs.select(
            pack_row(), self._probabilities("text").alias("chances")
        )
        return unpack_row(
            scored_df,
            **{f"p_{name}": f"chances[{i}]" for i, name in enumerate(self.links)},
        )

    def drop_flagged(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Return, unchanged, the rows whose probability is below the threshold in all the given categories."""
        category_indices = [list(self.links).index(name) for name in categories]
        flags = F.filter(
            self._probabilities("text"),
            lambda prob, i: i.isin(category_indices) & (prob >= threshold),
        )
        return docs.where(F.size(flags) == 0)

    def _probabilities(self, text_col: str) -> Column:
        @F.arrow_udf("array<double>")
        def apply_chain(texts: pa.Array) -> pa.Array:
            probs = np.empty((len(self.links), len(texts)))
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                features = _extract_features(texts[chunk], self.vocabulary)
                for i, model in enumerate(self.links.values()):
                    probs[i, chunk] = model.probabilities(features, probs[:i, chunk])
            return matrix_to_list_array(probs.T)

        return apply_chain(text_col)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Train a chain on the labelled documents. `labels` has doc_id and one 0/1 column per category.

    A null label excludes the document from that category only. Conflicting labels for a document resolve to 1.
    Labels with a null or unmatched id are ignored. Documents are deduplicated by id, and identical texts are assigned
    to the same fold. A category without positive examples gets a probability of practically 0.
    """
    examples = _sample_training_examples(docs, labels, categories, settings)
    selected_terms = _select_discriminative_terms(examples, len(categories), settings)
    vocabulary = sorted({term for terms in selected_terms.values() for term in terms})
    features, folds, label_matrix = _collect_training_data(
        examples, vocabulary, len(categories)
    )
    models, prev_probs = {}, []

    def fit(category_idx: int, holdout_fold: int) -> CategoryModel:
        term_ids = np.searchsorted(
            vocabulary, selected_terms[category_idx, holdout_fold]
        )
        train_labels = np.where(
            folds == holdout_fold, -1, label_matrix[:, category_idx]
        )
        return _fit_category_model(
            features, prev_probs, train_labels, term_ids, len(vocabulary), settings
        )

    for category_idx, name in enumerate(categories):
        models[name] = fit(category_idx, settings.folds)
        if name != categories[-1]:
            fold_probs = [
                fit(category_idx, fold).probabilities(features, prev_probs)
                for fold in range(settings.folds)
            ]
            prev_probs.append(np.array(fold_probs)[folds, np.arange(len(folds))])
    return ClassifierChain(vocabulary, models)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample labelled texts, each with its fold and a label array that encodes null as -1."""
    label_array = F.array(
        *(
            F.coalesce(F.max(F.col(name).cast("boolean")).cast("int"), F.lit(-1))
            for name in categories
        )
    )
    labelled_df = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(label_array.alias("truth"))
    )
    labelled_df = materialize(
        labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_df = bounded_sample(
        labelled_df,
        settings.max_training_documents,
        F.lit(1),
        F.col("doc_id"),
        F.lit(""),
        settings.seed,
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    texts_df = texts_df.groupBy("doc_id", "truth").agg(F.max("text").alias("text"))
    return materialize(
        texts_df.withColumn(
            "fold", F.pmod(shuffle_key(settings.seed, "fold", "text"), settings.folds)
        )
    )


def _select_discriminative_terms(
    examples: DataFrame, num_categories: int, settings: ChainSettings
) -> dict[tuple[int, int], list[str]]:
    """Select the terms that are significantly denser in positive texts, for each category and holdout fold.

    A term's absence also counts as evidence, which detects common words that occur in every positive text.
    A fit never uses the labels of its holdout fold. Fold index `settings.folds` means nothing is held out.
    """
    cells = [
        (i, fold, label)
        for i in range(num_categories)
        for fold in range(settings.folds)
        for label in (0, 1)
    ]
    totals = examples.agg(
        *(
            F.expr(f"count_if(truth[{i}] = {label} AND fold = {fold})")
            for i, fold, label in cells
        )
    )
    totals, stats_sql = totals.first(), {}
    for category_idx, holdout_fold in np.ndindex(num_categories, settings.folds + 1):
        neg_cells, pos_cells = (
            [
                cells.index((category_idx, fold, label))
                for fold in range(settings.folds)
                if fold != holdout_fold
            ]
            for label in (0, 1)
        )
        num_neg, num_pos = (
            sum(totals[cell] for cell in label_cells)
            for label_cells in (neg_cells, pos_cells)
        )
        stats_sql[category_idx, holdout_fold] = f"""struct(
            {category_idx} AS position, {holdout_fold} AS left_out, {(num_pos + 0.5) / (num_pos + num_neg + 1)}D AS rate,
            {_sum_cells_sql("density", pos_cells)} AS yes, {num_pos} - {_sum_cells_sql("holders", pos_cells)} AS yes_without,
            {_sum_cells_sql("density", neg_cells)} AS no, {num_neg} - {_sum_cells_sql("holders", neg_cells)} AS no_without,
            {_sum_cells_sql("holders", pos_cells + neg_cells)} AS texts)"""
    llr_sql = f"{_log_likelihood_ratio_sql('yes', 'no')} + {_log_likelihood_ratio_sql('yes_without', 'no_without')}"
    sums = (
        F.array(*(F.sum(F.col(name)[cell]) for cell in range(len(cells)))).alias(name)
        for name in _TERM_STAT_COLUMNS
    )
    selected_df = (
        examples.mapInArrow(
            partial(_aggregate_term_stats, cells),
            "term string, density array<float>, holders array<int>",
        )
        .groupBy("term")
        .agg(*sums)
        .selectExpr("term", f"inline(array({', '.join(stats_sql.values())}))")
        .selectExpr(
            "position",
            "left_out",
            "term",
            "texts",
            f"if(yes > rate * (yes + no), {llr_sql}, 0) AS evidence",
        )
        .where(F.col("evidence") >= settings.min_evidence)
        .where(F.col("evidence") >= settings.min_evidence_per_text * F.col("texts"))
    )
    selected_terms = {key: [] for key in stats_sql}
    for category_idx, holdout_fold, term in sorted(
        selected_df.select("position", "left_out", "term").collect()
    ):
        selected_terms[category_idx, holdout_fold].append(term)
    return selected_terms


def _sum_cells_sql(stat_col: str, cells: list[int]) -> str:
    return f"({' + '.join(f'{stat_col}[{cell}]' for cell in cells)})"


def _log_likelihood_ratio_sql(pos_col: str, neg_col: str) -> str:
    """Build SQL for the log-likelihood ratio of two totals against the expected proportions `rate` and 1 - `rate`."""
    parts = ((pos_col, "rate"), (neg_col, "(1 - rate)"))
    return " + ".join(
        f"if({col} > 0, {col} * ln({col} / ({pos_col} + {neg_col}) / {prior}), 0)"
        for col, prior in parts
    )


def _aggregate_term_stats(
    cells: list[tuple[int, int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each term's density and document frequency per (category, fold, label) cell."""
    for examples in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
    ):
        words, codes, lengths = _tokenize(examples["text"])
        labels, folds = (
            flatten_to_numpy(examples["truth"]).reshape(len(examples), -1),
            examples["fold"].to_numpy(),
        )
        cell_masks = [
            (labels[:, i] == label) & (folds == fold) for i, fold, label in cells
        ]
        for form in map(pc.dictionary_encode, _iter_word_forms(words)):
            text_ids, term_ids, densities = _compute_term_densities(
                form.indices, codes, lengths
            )
            num_terms, cell_entries = len(form.dictionary), [
                np.flatnonzero(mask[text_ids]) for mask in cell_masks
            ]
            density_sums = np.column_stack(
                [
                    np.bincount(term_ids[idx], densities[idx], num_terms)
                    for idx in cell_entries
                ]
            )
            doc_freqs = np.column_stack(
                [
                    np.bincount(term_ids[idx], minlength=num_terms)
                    for idx in cell_entries
                ]
            )
            stats = [
                matrix_to_list_array(density_sums.astype(np.float32)),
                matrix_to_list_array(doc_freqs.astype(np.int32)),
            ]
            yield pa.record_batch(
                [form.dictionary, *stats], ["term", *_TERM_STAT_COLUMNS]
            )


def _collect_training_data(
    examples: DataFrame, vocabulary: list[str], num_categories: int
) -> tuple[_Features, np.ndarray, np.ndarray]:
    """Collect the sample's features, folds and labels, with at most two numbers per text and vocabulary term."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
        ):
            features = _extract_features(rows["text"], vocabulary)
            text_order = np.argsort(features.texts, kind="stable")
            sizes = np.bincount(features.texts, minlength=len(rows))
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ("order", "fold", "truth")},
                    "terms": to_list_array(
                        features.terms[text_order].astype(np.int32), sizes
                    ),
                    "densities": to_list_array(features.densities[text_order], sizes),
                    "shape": matrix_to_list_array(features.shape),
                }
            )

    schema = "order long, fold long, truth array<int>, terms array<int>, densities array<float>, shape array<double>"
    table = examples.selectExpr(
        "xxhash64(doc_id) AS order", "fold", "truth", "text"
    ).mapInArrow(featurize, schema)
    table = table.toArrow().sort_by("order")
    text_ids = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    term_ids, densities, shape, labels = (
        flatten_to_numpy(table[name])
        for name in ("terms", "densities", "shape", "truth")
    )
    features = _Features(
        text_ids, term_ids, densities, shape.reshape(-1, _NUM_SHAPE_FEATURES)
    )
    return features, table["fold"].to_numpy(), labels.reshape(-1, num_categories)


def _fit_category_model(
    features: _Features,
    prev_probs: list,
    labels: np.ndarray,
    term_ids: np.ndarray,
    vocab_size: int,
    settings: ChainSettings,
) -> CategoryModel:
    """Fit a regularized logistic regression on the given terms and all dense features, skipping texts labelled -1."""
    dense_features = np.column_stack([features.shape, *prev_probs])
    term_weights = np.zeros(vocab_size)
    if not ((labels == 0).any() and (labels == 1).any()):
        return CategoryModel(
            term_weights,
            np.eye(dense_features.shape[1])[0] * (50 if (labels == 1).any() else -50),
        )
    is_labelled = labels >= 0
    entry_mask = is_labelled[features.texts] & np.isin(features.terms, term_ids)
    # Center the dense features to avoid collinearity with the intercept in the first column.
    means = np.append(0, dense_features[is_labelled, 1:].mean(axis=0))
    rows, columns = np.indices(dense_features[is_labelled].shape)
    design = _DesignMatrix(
        np.append(rows, (is_labelled.cumsum() - 1)[features.texts[entry_mask]]),
        np.append(
            columns, len(means) + np.searchsorted(term_ids, features.terms[entry_mask])
        ),
        np.append(dense_features[is_labelled] - means, features.densities[entry_mask]),
        (len(rows), len(means) + len(term_ids)),
    )
    dense_weights, term_weights[term_ids] = np.split(
        _minimize(design, labels[is_labelled], settings), [len(means)]
    )
    dense_weights[0] -= dense_weights @ means
    return CategoryModel(term_weights, dense_weights)


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> _DesignMatrix:
        entry_mask = column_mask[self.columns]
        columns = (column_mask.cumsum() - 1)[self.columns[entry_mask]]
        return _DesignMatrix(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            (self.shape[0], np.count_nonzero(column_mask)),
        )


def _minimize(
    design: _DesignMatrix, labels: np.ndarray, settings: ChainSettings
) -> np.ndarray:
    """Minimize the loss with orthant-wise Newton steps (Byrd et al., "A family of second-order methods for convex
    l1-regularized optimization", 2016). Weights that would flip sign are clipped to zero; overshooting raises damping.
    """
    lasso = settings.penalty
    ridge = settings.penalty * _RIDGE_RATIO

    def compute_loss(weights: np.ndarray) -> float:
        penalties = lasso * np.abs(weights) + ridge * weights**2 / 2
        return (
            np.logaddexp(0, (1 - 2 * labels) * design.times(weights)).sum()
            + penalties.sum()
        )

    weights, damping = np.zeros(design.shape[1]), 1.0
    for _ in range(settings.max_steps):
        probs = _sigmoid(design.times(weights))
        smooth_grad = design.column_sums(probs - labels) + ridge * weights
        pseudo_grad = smooth_grad + np.where(
            weights == 0, -smooth_grad.clip(-lasso, lasso), lasso * np.sign(weights)
        )
        if np.abs(pseudo_grad).max() <= settings.tolerance:
            return weights
        signs = np.sign(np.where(weights == 0, -pseudo_grad, weights))
        free_design = design.only(signs != 0)
        variances = probs * (1 - probs)
        step = np.zeros(len(weights))
        hessian_product = partial(
            _hessian_vector_product, free_design, variances, ridge + damping
        )
        step[signs != 0] = _solve_conjugate_gradient(
            hessian_product,
            pseudo_grad[signs != 0],
            free_design.column_sums(variances, 2) + ridge + damping,
        )
        current_loss = compute_loss(weights)
        step_size = 1.0
        while (
            compute_loss(
                candidate := signs * (signs * (weights - step_size * step)).clip(min=0)
            )
            > current_loss
        ):
            step_size /= 2
        weights, damping = candidate, (
            damping / 2 if step_size == 1 else max(damping, ridge) * 4
        )
    logger.warning("a toxicity model did not converge in %d steps", settings.max_steps)
    return weights


def _hessian_vector_product(
    design: _DesignMatrix, spreads: np.ndarray, ridge: float, direction: np.ndarray
) -> np.ndarray:
    return design.column_sums(spreads * design.times(direction)) + ridge * direction


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a linear system by Jacobi-preconditioned conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > initial_sq_norm / 100:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _extract_features(texts: pa.Array, vocabulary: list[str]) -> _Features:
    """Extract term densities and shape features: an intercept, log word count and log mean word length."""
    words, codes, lengths = _tokenize(texts)
    vocab_array = pa.array(vocabulary, pa.string())
    triples = [
        _compute_term_densities(pc.index_in(form, vocab_array), codes, lengths)
        for form in _iter_word_forms(words)
    ]
    word_lengths = (pc.utf8_length(texts).fill_null(0).to_numpy() + 6) / (lengths + 1)
    shape = np.column_stack(
        [np.ones(len(texts)), np.log1p(lengths), np.log(word_lengths.clip(3, 12))]
    )
    return _Features(*map(np.concatenate, zip(*triples)), shape)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    return tokenize_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        ASCII_SYMBOLS,
    )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their hyphen-terminated stems of each length. A stem is null if the word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(word_lengths, length), stems, None)


def _compute_term_densities(
    word_to_term: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (text, term, density) arrays for the terms that occur, given each distinct word's term index or null."""
    term_ids = word_to_term.fill_null(-1).to_numpy()[codes]
    positions = np.flatnonzero(term_ids >= 0)
    text_ids = np.searchsorted(np.cumsum(lengths), positions, "right")
    pairs, counts = np.unique(
        (text_ids << 32) + term_ids[positions], return_counts=True
    )
    text_ids, term_ids = np.divmod(pairs, 2**32)
    densities = np.log2(
        1 + counts * 2 * _PARAGRAPH_WORDS / (lengths[text_ids] + _PARAGRAPH_WORDS)
    )
    return (
        text_ids,
        term_ids,
        np.round(densities * _DENSITY_STEPS).astype(np.float32) / _DENSITY_STEPS,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
