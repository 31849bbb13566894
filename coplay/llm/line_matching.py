"""Line shingling, MinHash LSH banding and Jaccard similarity verification."""

from __future__ import annotations

import random
from dataclasses import dataclass
from itertools import combinations, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    encode,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from coplay.settings import RANDOM_SEED

# A fixed-width encoding lets a shingle be sliced by offset without scanning the preceding characters.
_ENCODING, _CHAR_BYTES = "UTF-32", 4

# Shingles per row; must be a power of two. Taking the minimum within each row avoids most signature updates.
_RUN = 16


@dataclass(frozen=True)
class LineMatching:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    A signature consists of trios of half bands, and each pair within a trio forms a band. This matches
    the recall of independent bands that use 50% more hash functions.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two near-duplicate lines.
        shingle_chars: Shingle length in code points. A shorter line forms a single shingle.
        trios: Number of trios per signature; each yields three bands.
        half_rows: Number of hash functions per half band.
        tile_lines: Average number of lines on each side of a tile. Does not affect the result.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    trios: int = 4
    half_rows: int = 2
    tile_lines: int = 512
    seed: int = RANDOM_SEED

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.trios, self.half_rows, self.tile_lines) < 1
        ):
            raise ValueError(
                f"need a threshold in (0, 1] and counts of at least 1, got {self}"
            )

    @property
    def recall(self) -> float:
        """Probability that two lines at the threshold share a bucket: 0.992 by default, higher for more similar lines."""
        half_band_prob = self.threshold**self.half_rows
        return (
            1
            - (1 - half_band_prob * half_band_prob * (3 - 2 * half_band_prob))
            ** self.trios
        )

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Return ``line, copies, buckets`` for each distinct ``line``, hashing its ``text`` to one 64-bit key per band."""
        chunks = lines.select("line", encode("text", _ENCODING).alias("chars"))
        chunks = chunks.withColumn("last", self._last_start(col("chars")))
        chunks = chunks.withColumn(
            "first", explode(sequence(lit(1), "last", lit(_CHAR_BYTES * _RUN)))
        )
        starts = [
            least(col("first").bitwiseOR(_CHAR_BYTES * step), "last")
            for step in range(_RUN)
        ]
        hashes = {
            f"hash_{step}": self._hash(col("chars"), start)
            for step, start in enumerate(starts)
        }
        rng = random.Random(self.seed)

        def min_hash(index: int) -> Column:
            # The hashes are well mixed, so a byte shift and a random XOR mask are enough to simulate a new permutation.
            shift, mask = 8 * (index % 6), rng.getrandbits(63)
            return expr(
                f"min(least({', '.join(f'shiftleft({name}, {shift}) ^ {mask}L' for name in hashes)}))"
            )

        keys, min_hashes = [], map(min_hash, count())
        for _ in range(self.trios):
            half_bands = [list(islice(min_hashes, self.half_rows)) for _ in range(3)]
            keys += [
                xxhash64(*first, *second)
                for first, second in combinations(half_bands, 2)
            ]
        copies = count_if(col("first") == 1).alias("copies")
        return (
            chunks.withColumns(hashes)
            .groupBy("line")
            .agg(copies, array(*keys).alias("buckets"))
        )

    def shingles(self, text_col: str) -> Column:
        """Return the distinct 64-bit shingle hashes of a text column."""

        def hash_shingles(encoded: Column) -> Column:
            starts = sequence(lit(1), self._last_start(encoded), lit(_CHAR_BYTES))
            return transform(starts, lambda start: self._hash(encoded, start))

        # Bind the encoded text to a lambda variable; a column reference would copy it from the row for every shingle.
        return array_distinct(
            transform(array(encode(text_col, _ENCODING)), hash_shingles)[0]
        )

    def similar(self, total_size: Column, diff_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their summed sizes and symmetric difference size."""
        return (total_size - diff_size) / (total_size + diff_size) >= self.threshold

    def _last_start(self, encoded: Column) -> Column:
        return greatest(
            length(encoded) - (_CHAR_BYTES * self.shingle_chars - 1), lit(1)
        )

    def _hash(self, encoded: Column, start: Column) -> Column:
        return xxhash64(substring(encoded, start, _CHAR_BYTES * self.shingle_chars))
