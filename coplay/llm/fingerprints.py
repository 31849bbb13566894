"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

Two signatures match at each position with a probability equal to the generalised Jaccard similarity of
their weighted terms: the sum of the per-term minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    floor,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coplay.llm.text import WORD_PATTERN, null_to_empty
from coplay.settings import RANDOM_SEED

NUM_SAMPLES = 64

# A set's minimum hash is exponentially distributed, with its total weight as the rate. It exceeds cutoff / weight
# with probability e^-40, far below that of a hash collision, so larger values are pruned to skip the logarithm.
_PRUNING_CUTOFF = 40.0


def _weighted_sample_hash(
    term: Column, weight: Column, total_weight: Column, salts: Sequence[int]
) -> Column:
    """Compute a term's hash for one sample. The minimum over a set identifies both the sampled term and its step.

    With ``r`` and ``c`` from Gamma(2, 1) and a uniform ``b``, the step is ``t = floor(ln(weight) / r + b)`` and
    the hash is ``c / exp(r * (t - b + 1))``. Here ``r = -ln(u1 u2)``, ``b = -ln(u1) / r`` and ``c = -ln(u3 u4)``.
    """
    hashes = [xxhash64(term.bitwiseXOR(salt)) for salt in salts]
    halves = [
        half
        for bits in hashes
        for half in (shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1))
    ]
    u1, u2, u3, u4 = ((half + 0.5) * 2.0**-32 for half in halves)
    hash_at_step_zero = -log(u3 * u4) * u2
    lower_bound = (1 - u3 * u4) * u2
    step = floor(log(u1 / weight) / log(u1 * u2))
    return when(
        (u1 <= weight) & (weight * u2 < 1),
        when(lower_bound * total_weight < _PRUNING_CUTOFF, hash_at_step_zero),
    ).otherwise(hash_at_step_zero * F.pow(u1 * u2, step))


def weighted_minhash(
    term: Column,
    weight: Column,
    total_weight: Column,
    samples: int = NUM_SAMPLES,
    seed: int = RANDOM_SEED,
) -> Column:
    """Aggregate a set's rows into a weighted MinHash signature of ``samples`` integers.

    Args:
        term: A 64-bit hash of the term, unique within the set.
        weight: The term's weight. Terms with a null or non-positive weight are ignored.
        total_weight: The sum of the set's weights, or any lower bound on it.
    """
    if samples < 1:
        raise ValueError(f"samples must be at least 1, got {samples}")
    rng = random.Random(seed)
    salts = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(samples)]
    return array(
        *(
            F.hash(
                F.min(
                    when(
                        weight > 0,
                        _weighted_sample_hash(term, weight, total_weight, pair),
                    )
                )
            )
            for pair in salts
        )
    )


def _word_counts(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count words without a shuffle, returning the keys, a text hash and ``term, weight, total`` per distinct word."""
    words = regexp_extract_all(lower(null_to_empty()), lit(WORD_PATTERN), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    key_aliases = [f"key_{i}" for i in range(len(keys) + 1)]
    hashed = docs.select(*keys, xxhash64(null_to_empty()), hashes).toDF(
        *key_aliases, "terms"
    )
    terms, run_end = col("terms"), col("end")
    run_ends = F.filter(
        sequence(lit(0), size(terms)),
        lambda i: ~get(terms, i).eqNullSafe(get(terms, i + 1)),
    )
    runs = hashed.withColumn("ends", run_ends)
    return runs.select("*", posexplode_outer("ends").alias("run", "end")).select(
        *key_aliases,
        get(terms, run_end).alias("term"),
        (run_end - coalesce(get("ends", col("run") - 1), lit(-1)))
        .cast("double")
        .alias("weight"),
        size(terms).cast("double").alias("total"),
    )


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full text, using its lowercased words weighted by frequency.

    Equal texts have equal fingerprints. Null texts and texts with no words share a fingerprint distinct from
    all others. Null keys are treated as regular keys, rows with the same keys and text are deduplicated, and
    empty input returns no rows.
    """
    signature = weighted_minhash(
        col("term"), col("weight"), col("total"), samples, seed
    ).alias("fingerprint")
    counts = _word_counts(docs, keys)
    *key_aliases, text_hash = counts.columns[: len(keys) + 1]
    return (
        counts.groupBy(*key_aliases, text_hash)
        .agg(signature)
        .drop(text_hash)
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions at which two fingerprints match, an unbiased estimate of their similarity."""
    return size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    ) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as eight lowercase hex digits per sample."""
    return lower(
        array_join(
            transform(
                fingerprint, lambda x: lpad(F.hex(x.bitwiseAND(2**32 - 1)), 8, "0")
            ),
            "",
        )
    )
