"""Deterministic pseudo-random sampling based on a seed and a row key.

Unlike `rand()`, results do not depend on partitioning or row order, and are stable across task retries.
Samples with different `salt` values are independent.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def shuffle_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudo-random order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(shuffle_key(seed, salt, *key_cols), 12) + 0.5) / float(
        2**52
    )


def normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(seed, f"{salt} radius", *key_cols)) * -2.0)
    return radius * F.cos(uniform(seed, f"{salt} angle", *key_cols) * math.tau)


def binomial(
    num_trials: Column,
    probability: Column,
    seed: int,
    salt: str,
    *key_cols: Column | str,
) -> Column:
    """Sample from a binomial distribution with a small number of trials. Return null if `num_trials` is null.

    Trial t (1-based) succeeds if `uniform(seed, salt, *key_cols, t)` is below `probability`. The key is hashed once and
    each trial is vectorized over a batch, whereas a SQL lambda would be interpreted for every row and trial.
    """

    @F.arrow_udf("int")
    def count_successes(keys: pa.Array, counts: pa.Array, probs: pa.Array) -> pa.Array:
        keys, successes = keys.to_numpy().view(np.uint64), np.zeros(len(keys), np.int32)
        trial_counts = counts.fill_null(0).to_numpy()
        probs = probs.fill_null(0).to_numpy()
        for trial in range(1, trial_counts.max(initial=0) + 1):
            successes += ~(
                ((_xxh64(trial, keys) >> 12).view(np.int64) + 0.5) * 2.0**-52 >= probs
            ) & (trial <= trial_counts)
        return pa.array(successes, mask=np.array(counts.is_null()))

    return count_successes(
        shuffle_key(seed, salt, *key_cols), num_trials, probability.cast("double")
    )


def _xxh64(value: int, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of a 32-bit integer for each seed."""
    prime1, prime2, prime3, prime5 = _XXH64_PRIMES
    hashes = (seeds + (prime5 + 4)) ^ (value * prime1 % 2**64)
    hashes = (hashes << 23 | hashes >> 41) * prime2 + prime3
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32
