"""Near-duplicate document detection using SimHash (Charikar, STOC 2002).

Text that is null or has no words gets fingerprint zero and is matched like any other. Long texts
are never truncated. Empty input produces an empty result.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from coplay.llm.batches import limit_arrow_batch_size
from coplay.llm.gray_index import PAGE_SIZE, find_hamming_links
from coplay.llm.groups import (
    select_representatives,
    find_roots,
    keep_representatives,
    union_find,
)
from coplay.llm.text import document_key, null_to_empty
from coplay.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The largest batch that cannot overflow the uint16 bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint, setting each bit that is set in over half of the XXH64 shingle hashes.

    Shingles are space-joined, ASCII-lowercased n-grams of ``shingle_words`` words, weighted by
    frequency. A text with fewer words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def compute_fingerprints(texts):
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(null_to_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group near duplicates and return ``doc_id, key, fingerprint, keep_id, group_size, kept`` for each row.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Exactly one row per group is kept, even among identical rows: one with the smallest id, nulls last.
    Fingerprints are deduplicated before indexing.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    forest = union_find(
        find_hamming_links(
            materialize(fingerprints.select("fingerprint").distinct()),
            max_distance,
            page_size,
        )
    )
    return select_representatives(
        find_roots(fingerprints, forest, "fingerprint", "group")
    ).select("key.doc_id", "*")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with their original columns."""
    return keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
