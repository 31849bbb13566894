"""Sequence packing of tokenized documents using sum-of-squares bin packing (Csirik et al., JACM 2006).

Each partition is packed as a stream, in bounded memory and without a shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coplay.llm.batches import limit_arrow_batch_size
from coplay.llm.text import null_to_empty
from coplay.llm.tokenizing import ID_TYPE, Encoder

CAPACITY = 2048
END_ID = 1
PAD_ID = 0
MIN_FILLER = 8

_BYTES_PER_ID = ID_TYPE.itemsize
_SEQUENCE_BATCH_SIZE = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored as bytes."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _BYTES_PER_ID

    def part(self, start: int, end: int) -> Piece:
        """Return the token slice ``[start, end)``, with offsets relative to this piece."""
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * _BYTES_PER_ID : end * _BYTES_PER_ID],
        )


class SumOfSquaresPacker:
    """Online bin packer that greedily minimizes the sum of squared open-window counts across fill levels.

    This keeps context windows open at many different fill levels, so most pieces find an exact fit.
    When the stream ends or ``max_open`` windows are open, the emptiest windows are split to fill the gaps
    in the fullest. Gaps smaller than ``min_filler`` tokens are left for padding.
    """

    def __init__(
        self, capacity: int, min_filler: int = MIN_FILLER, max_open: int = 4096
    ) -> None:
        self.capacity = capacity
        self._min_filler = max(min_filler, 1)
        self._max_open = max_open
        self.levels: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._n_open = 0
        # Change in the sum of squares when a window leaves or enters a fill level. Empty and full windows are excluded.
        self._leaving = np.array([0.0] + [np.inf] * capacity)
        self._entering = np.array([1.0] * capacity + [0.0])

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack a stream of documents into windows. Oversized documents are split into full windows and a remainder."""
        for document in documents:
            for start in range(0, document.length, self.capacity):
                if full_window := self.place(
                    document.part(start, start + self.capacity)
                ):
                    yield full_window
            if self._n_open >= self._max_open:
                yield from self._close_all()
        yield from self._close_all()

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the lowest-cost window, preferring the fullest on ties, and return the window if it is full."""
        max_level = self.capacity - piece.length
        costs = self._leaving[: max_level + 1] + self._entering[piece.length :]
        level = max_level - int(costs[::-1].argmin())
        window = self._take(level) if level else []
        window.append(piece)
        if level == max_level:
            return window
        self.levels[level + piece.length].append(window)
        self._recount(level + piece.length, +1)
        return None

    def _take(self, level: int) -> list[Piece]:
        window = self.levels[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        n = len(self.levels[level])
        self._leaving[level], self._entering[level] = (
            1 - 2 * n if n else np.inf
        ), 1 + 2 * n
        self._n_open += delta

    def _close_all(self) -> Iterator[list[Piece]]:
        queue = deque(
            self._take(level)
            for level, windows in enumerate(self.levels)
            for _ in range(len(windows))
        )
        while queue:
            window = queue.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while queue and gap >= self._min_filler:
                piece = queue[0].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    queue[0].append(piece.part(gap, piece.length))
                elif not queue[0]:
                    queue.popleft()
                gap -= window[-1].length
            yield window


def _build_sequence(sequence_id: int, window: list[Piece], padding: bytes) -> dict:
    ids = b"".join(piece.ids for piece in window)
    offsets = accumulate((piece.length for piece in window), initial=0)
    pieces = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets)
    ]
    n_tokens = len(ids) // _BYTES_PER_ID
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids + padding[len(ids) :],
        "pieces": pieces,
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
    min_filler: int = MIN_FILLER,
) -> DataFrame:
    """Tokenize and pack documents into ``sequence_id, n_tokens, ids, pieces`` rows, with each token appearing once.

    Each document is terminated with ``end_id``; null or empty text yields only that token. ``ids`` holds
    ``capacity`` little-endian uint32 values, padded with ``pad_id`` after the first ``n_tokens``.
    ``pieces`` lists ``doc_id, start, length, doc_tokens, offset``. Duplicate rows are packed separately,
    null document ids are preserved, and empty input produces no sequences.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        min_filler: Minimum gap size that justifies splitting a document. When set to ``capacity``,
            only documents longer than a sequence are split.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    limit_arrow_batch_size(docs.sparkSession)
    piece_ddl = f"doc_id {docs.select('doc_id').dtypes[0][1]}, start long, length long, doc_tokens long, offset long"
    schema = StructType.fromDDL(
        f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{piece_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    end_token = np.array(end_id, ID_TYPE).tobytes()
    padding = np.full(capacity, pad_id, ID_TYPE).tobytes()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches):
        # Workers retain broadcast values across tasks, so storing the encoder there lets them reuse its word cache.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        documents = (
            Piece(doc_id, len(ids) // _BYTES_PER_ID + 1, 0, ids + end_token)
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                worker_cache["encoder"].encode(batch["text"]),
            )
        )
        windows = SumOfSquaresPacker(capacity, min_filler).pack(documents)
        rows = (
            _build_sequence(*numbered, padding)
            for numbered in enumerate(windows, TaskContext.get().partitionId() << 32)
        )
        while chunk := list(islice(rows, _SEQUENCE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        docs.select("doc_id", null_to_empty())
        .toDF("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Return a manifest of packed sequences: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    piece_ids = substring(
        "ids", col("offset") * _BYTES_PER_ID + 1, col("length") * _BYTES_PER_ID
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
