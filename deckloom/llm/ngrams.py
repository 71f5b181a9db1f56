"""Document scoring with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

Each order's maximum-likelihood estimate is interpolated with the next lower order, down to a uniform distribution.
The weights depend on context frequency and are fitted by expectation-maximisation on held-out ("deleted") documents,
which are excluded from the counts during fitting.

Counts cover every training token and are never collected or pruned. Documents are packed into blocks, and each block
sends its distinct n-gram hashes and local counts to the shards that own those hash ranges. Each shard sums the counts
and responds to every block in request order. A frequent n-gram thus costs one entry per block, not one per occurrence.
With many shards, messages are routed through relays so that their number grows linearly with corpus size rather than
quadratically.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deckloom.functions.draws import DEFAULT_SEED, uniform
from deckloom.llm.batches import (
    WHITE_SPACE,
    to_list_array,
    extend_hash,
    sizes_to_offsets,
    iter_run_slices,
    tokenize_words,
    chunk_texts,
)
from deckloom.operators.reuse import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

BLOCK_BYTES = 6 * 2**20
SHARD_TOKENS = 1_000_000
FAN_OUT = 512
# Document roles: always counted, held out until the weights are fitted, or never counted.
_RETAINED, _DELETED, _UNCOUNTED = range(3)
# Contexts are bucketed by the bit length of their count.
_BUCKETS = 65
_LEVELS_PER_BIT = 32
_UNSEEN_LEVEL = -2000 * _LEVELS_PER_BIT
_START_TOKEN_HASH = np.uint64(1)

_REQUEST_SCHEMA = "shard long, block long, role long, steps binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard long, block long, role long, counts binary, retained binary, types long"
)
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, training token count, vocabulary size, and interpolation weights by order and context bucket."""

    scores: DataFrame
    tokens: int
    vocabulary: int
    weights: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class _CorpusTotals:
    """Counts of the empty context (`tokens`) and the start-of-document context (`documents`), plus vocabulary size."""

    tokens: int
    documents: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Fit the model on the rows where `train` is true, then score every row.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended, so null or empty text has one
    token. Tokens and n-grams are identified by 64-bit hashes. `scores` has one row per input row: doc_id, n_tokens,
    n_known (tokens seen in training), unigram_score and score. The scores are log10 probabilities of the whole text
    under the add-half unigram model and the interpolated model, respectively. All out-of-vocabulary words share one
    unknown token.

    Duplicate rows are counted separately, and a null doc_id is passed through. With no training rows both scores are
    0, and with no held-out rows the weights default to 0.5. `block_bytes` and `shard_tokens` bound task memory, and
    `fan_out` bounds the number of messages per block or relay; none of them affects the results. A text larger than
    `block_bytes` gets its own block. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    is_held_out = (
        uniform(seed, "deleted interpolation", "doc_id", "text") < held_out_fraction
    )
    role = (
        F.when(train & is_held_out, _DELETED)
        .when(train, _RETAINED)
        .otherwise(_UNCOUNTED)
    )
    blocks, metrics = materialize_with_metrics(
        docs.select("doc_id", "text", role.alias("role"))
        .mapInArrow(
            partial(_pack_blocks, block_bytes),
            f"role long, doc_ids array<{id_type}>, tokens long, lengths binary, words binary, codes binary",
        )
        .withColumn("block", F.monotonically_increasing_id()),
        tokens=F.array(
            *(
                F.expr(f"coalesce(sum(if(role = {role}, tokens, 0)), 0)")
                for role in range(3)
            )
        ),
        documents=F.array(
            *(
                F.expr(f"coalesce(sum(if(role = {role}, size(doc_ids), 0)), 0)")
                for role in range(3)
            )
        ),
    )
    shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        sum(metrics["tokens"]) // shard_tokens,
        2,
    )
    responses, vocab_size = _count_ngrams(blocks, order, shards, fan_out)
    retained_totals = _CorpusTotals(
        metrics["tokens"][_RETAINED], metrics["documents"][_RETAINED], vocab_size
    )
    train_totals = _CorpusTotals(
        sum(metrics["tokens"][:_UNCOUNTED]),
        sum(metrics["documents"][:_UNCOUNTED]),
        vocab_size,
    )
    weights = _fit_interpolation_weights(blocks, responses, retained_totals, order)
    scores = blocks.groupBy("block").cogroup(
        responses.drop("retained").groupBy("block")
    )
    scores = scores.applyInArrow(
        lambda block, block_responses: _score_block(
            block, block_responses, train_totals, weights
        ),
        f"doc_id {id_type}, {_SCORE_SCHEMA}",
    )
    return ScoredCorpus(scores, train_totals.tokens, vocab_size, weights)


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack documents by role into dictionary-encoded blocks: word hashes, most frequent first, and an index per token."""
    for batch in batches:
        for role in batch["role"].unique().to_pylist():
            docs = batch.filter(pc.field("role") == role)
            for chunk in chunk_texts(docs["text"], block_bytes):
                words, codes, lengths = tokenize_words(docs["text"][chunk], WHITE_SPACE)
                hashes = np.fromiter(
                    map(xxh64_intdigest, [*words.cast("binary").to_pylist(), b""]),
                    np.uint64,
                )
                codes = np.insert(codes, np.cumsum(lengths), len(words))
                freq_order = np.argsort(-np.bincount(codes))
                block = {
                    "lengths": lengths + 1,
                    "words": hashes[freq_order],
                    "codes": np.argsort(freq_order)[codes],
                }
                yield pa.record_batch(
                    {
                        "role": [role],
                        "doc_ids": to_list_array(docs["doc_id"][chunk], [len(lengths)]),
                        "tokens": [len(codes)],
                    }
                    | {name: [_compress_ints(values)] for name, values in block.items()}
                )


def _iter_ngram_hashes(block: dict) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield the hashes of the n-grams ending at each token in the block."""
    token_hashes = ngram_hashes = _unpack(block["words"])[_unpack(block["codes"])]
    doc_offsets = _starts(block)
    while True:
        yield ngram_hashes
        ngram_hashes = extend_hash(
            _lag_values(ngram_hashes, doc_offsets, _START_TOKEN_HASH), token_hashes
        )


def _count_ngrams(
    blocks: DataFrame, order: int, shards: int, fan_out: int
) -> tuple[DataFrame, int]:
    """Return the n-gram count responses for all blocks and the training vocabulary size.

    Orders are processed sequentially so that only one order's shuffle files exist at a time.
    """
    responses, distinct_counts, span = [], [], 1
    while span * fan_out < shards:
        span *= fan_out
    with eager_shuffle_cleanup(blocks.sparkSession):
        for length in range(1, order + 1):
            requests = blocks.drop("doc_ids").mapInArrow(
                partial(_emit_count_requests, length, shards, span), _REQUEST_SCHEMA
            )
            order_responses = _route_requests(requests, shards, span, fan_out)
            order_responses, metrics = materialize_with_metrics(
                order_responses, types=F.expr("coalesce(sum(types), 0)")
            )
            responses.append(order_responses.withColumn("length", F.lit(length)))
            distinct_counts.append(metrics["types"])
    return reduce(DataFrame.union, responses), distinct_counts[0]


def _route_requests(
    requests: DataFrame, shards: int, span: int, fan_out: int
) -> DataFrame:
    """Resolve requests that each cover `span` shards. Relays merge requests and forward them as a block would."""
    if span == 1:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_requests, _RESPONSE_SCHEMA
        )

    def merge_requests(relay_requests: pa.Table) -> pa.Table:
        hashes, counts, _ = _decode_requests(relay_requests)
        hashes, hash_idx = np.unique(hashes, return_inverse=True)
        sender = {
            "block": relay_requests["relay"][0].as_py(),
            "role": relay_requests["role"][0].as_py(),
        }
        return pa.table(
            _encode_requests(
                sender, hashes, np.bincount(hash_idx, counts), shards, span // fan_out
            )
        )

    def scatter_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        (hashes, _, sizes), responses = _decode_requests(
            relay_requests
        ), responses.sort_by("shard")
        retained = (
            _joined(responses["retained"])
            if relay_requests["role"][0].as_py() == _DELETED
            else None
        )
        hash_idx = np.unique(hashes, return_inverse=True)[1]
        return _build_responses(
            relay_requests,
            hash_idx,
            sizes,
            _joined(responses["counts"]),
            retained,
            pc.sum(responses["types"]).as_py(),
        )

    relay_id = F.xxhash64("shard", "role", F.pmod(F.xxhash64("block"), span))
    relays = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")
    responses = materialize(
        _route_requests(
            relays.applyInArrow(merge_requests, _REQUEST_SCHEMA),
            shards,
            span // fan_out,
            fan_out,
        )
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        scatter_responses, _RESPONSE_SCHEMA
    )


def _emit_count_requests(
    length: int, shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        hashes, counts = np.unique(
            next(islice(_iter_ngram_hashes(block), length - 1, None)),
            return_counts=True,
        )
        yield _encode_requests(block, hashes, counts, shards, span)


def _encode_requests(
    sender: dict, hashes: np.ndarray, counts: np.ndarray, shards: int, span: int
) -> pa.RecordBatch:
    """Delta-encode sorted hashes and pack them with their counts into one request per group of `span` shards."""
    destinations = hashes // np.uint64(2**64 // shards + 1) // np.uint64(span)
    return pa.RecordBatch.from_pylist(
        [
            {
                "shard": int(destinations[run.start]),
                "block": sender["block"],
                "role": sender["role"],
            }
            | {
                "steps": _compress_ints(np.diff(hashes[run], prepend=np.uint64(0))),
                "counts": _compress_ints(counts[run]),
            }
            for run in iter_run_slices(destinations)
        ]
    )


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated hashes and counts of all requests, and the number of entries in each request."""
    hashes = [np.cumsum(_unpack(deltas)) for deltas in requests["steps"].to_pylist()]
    return np.concatenate(hashes), _joined(requests["counts"]), list(map(len, hashes))


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    (hashes, counts, sizes), roles = (
        _decode_requests(requests),
        requests["role"].to_numpy(),
    )
    hash_idx, _ = pd.factorize(hashes)
    totals = np.bincount(hash_idx, counts * np.repeat(roles != _UNCOUNTED, sizes))
    retained = np.bincount(hash_idx, counts * np.repeat(roles == _RETAINED, sizes))
    return _build_responses(
        requests, hash_idx, sizes, totals, retained, int(np.count_nonzero(totals))
    )


def _build_responses(
    requests: pa.Table,
    hash_idx: np.ndarray,
    sizes: list[int],
    totals: np.ndarray,
    retained: np.ndarray | None,
    num_distinct: int,
) -> pa.Table:
    """Return each request's training counts. Held-out blocks also get counts that exclude all held-out documents."""
    request_indices = np.split(hash_idx, np.cumsum(sizes)[:-1])
    roles = requests["role"].to_numpy()
    packed_retained = [
        _compress_ints(retained[idx]) if role == _DELETED else b""
        for idx, role in zip(request_indices, roles)
    ]
    return pa.table(
        {name: requests[name] for name in ("shard", "block", "role")}
        | {
            "counts": [_compress_ints(totals[idx]) for idx in request_indices],
            "retained": packed_retained,
        }
        | {"types": [num_distinct] + [0] * (len(request_indices) - 1)}
    )


def _joined(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(values) for values in packed.to_pylist()])


def _get_token_counts(
    block: dict, responses: pa.Table, count_col: str
) -> list[np.ndarray]:
    """For each order, return the corpus count of the n-gram ending at each token in the block."""
    responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
    counts = []
    for run, ngram_hashes in zip(
        iter_run_slices(responses["length"].to_numpy()), _iter_ngram_hashes(block)
    ):
        counts.append(
            _joined(responses[count_col][run])[
                np.unique(ngram_hashes, return_inverse=True)[1]
            ]
        )
    return counts


def _iter_mle_estimates(
    counts: list[np.ndarray], doc_offsets: np.ndarray, totals: _CorpusTotals
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each order, yield every token's context bucket and maximum-likelihood estimate.

    Every token except the end token has a successor, so a context's count equals the count of the (n-1)-gram ending at
    the previous token.
    """
    context_counts = np.full(len(counts[0]), totals.tokens)
    for ngram_counts in counts:
        yield np.frexp(context_counts)[1], ngram_counts / np.maximum(context_counts, 1)
        context_counts = _lag_values(ngram_counts, doc_offsets, totals.documents)


def _interpolate(
    estimates: Iterator, weights: tuple[np.ndarray, ...], totals: _CorpusTotals
) -> np.ndarray | float:
    """Interpolate the orders that have weights, leaving higher orders unconsumed in `estimates`."""
    probs = 1 / (totals.vocabulary + 1)
    for weight, (buckets, estimate) in zip(weights, estimates):
        probs = probs + weight[buckets] * (estimate - probs)
    return probs


def _fit_interpolation_weights(
    blocks: DataFrame, responses: DataFrame, retained_totals: _CorpusTotals, order: int
) -> tuple[np.ndarray, ...]:
    """Fit each order's weights on the held-out documents, lowest order first.

    A token's contribution depends only on its bucket and the ratio of the two probabilities being interpolated. One
    pass builds a histogram over these, with ratios quantized to about one percent, so it stays small at any corpus size.
    """

    def get_retained_counts(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        counts = _get_token_counts(block.to_pylist()[0], block_responses, "retained")
        return pa.table(
            {"lengths": block["lengths"], "counts": [list(map(_compress_ints, counts))]}
        )

    def build_histogram(
        fitted_weights: tuple[np.ndarray, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            estimates = _iter_mle_estimates(
                list(map(_unpack, block["counts"])), _starts(block), retained_totals
            )
            lower_order_probs = _interpolate(estimates, fitted_weights, retained_totals)
            buckets, estimate = next(estimates)
            with np.errstate(divide="ignore"):
                levels = np.rint(
                    np.log2(estimate / lower_order_probs) * _LEVELS_PER_BIT
                ).clip(min=_UNSEEN_LEVEL)
            tokens = pa.table({"bucket": buckets, "level": levels.astype(np.int32)})
            yield from tokens.group_by(["bucket", "level"]).aggregate(
                [([], "count_all")]
            ).to_batches()

    blocks, responses = (
        df.where(F.col("role") == _DELETED).drop("doc_ids", "counts")
        for df in (blocks, responses)
    )
    held_out = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    held_out = materialize(
        held_out.applyInArrow(
            get_retained_counts, "lengths binary, counts array<binary>"
        )
    )
    weights = ()
    for _ in range(order):
        histogram = held_out.mapInArrow(
            partial(build_histogram, weights), "bucket int, level int, count_all long"
        )
        histogram = sorted(
            histogram.groupBy("bucket", "level").sum("count_all").collect()
        )
        buckets, levels, token_counts = np.array(histogram, float).reshape(-1, 3).T
        weights += (
            expectation_maximisation(
                buckets, np.exp2(levels / _LEVELS_PER_BIT), token_counts
            ),
        )
    return weights


def expectation_maximisation(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Estimate each bucket's weight from token counts grouped by the ratio of estimate to lower-order probability.

    A pseudocount of one shrinks each weight towards the previous bucket's, which fills empty buckets and keeps weights
    below 1. Bucket 0 holds unseen contexts, so it has no estimate and its weight is zero.
    """
    weights, prior = np.zeros(_BUCKETS), 0.5
    for bucket in range(1, _BUCKETS):
        ratio = ratios[buckets == bucket]
        count = token_counts[buckets == bucket]
        weight, prev_weight = 0.5, 0.0
        while abs(weight - prev_weight) > 1e-7:
            responsibility = weight * ratio / (weight * ratio + 1 - weight)
            weight, prev_weight = (count @ responsibility + prior) / (
                count.sum() + 1
            ), weight
        weights[bucket], prior = weight, min(weight, 0.999)
    return weights


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    totals: _CorpusTotals,
    weights: tuple[np.ndarray, ...],
) -> pa.Table:
    packed = block.drop_columns("doc_ids").to_pylist()[0]
    counts = _get_token_counts(packed, responses, "counts")
    doc_offsets = _starts(packed)
    per_token = {
        "n_tokens": np.ones(len(counts[0]), np.int64),
        "n_known": (counts[0] > 0).astype(np.int64),
        "unigram_score": np.log10(
            (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
        ),
        "score": np.log10(
            _interpolate(
                _iter_mle_estimates(counts, doc_offsets, totals), weights, totals
            )
        ),
    }
    per_doc = {
        name: np.add.reduceat(values, doc_offsets) for name, values in per_token.items()
    }
    return pa.table({"doc_id": pc.list_flatten(block["doc_ids"])} | per_doc)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _starts(block: dict) -> np.ndarray:
    return sizes_to_offsets(_unpack(block["lengths"]))[:-1]


def _lag_values(
    values: np.ndarray, doc_offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[doc_offsets] = fill_value
    return shifted


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, least significant first, omitting unused high bytes."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<u8").ravel()
