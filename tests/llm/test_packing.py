"""Tests for tokenization, sum-of-squares bin packing and round trips through packed sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coplay.llm import queries, tokenizing
from coplay.llm.packing import Piece, SumOfSquaresPacker, pack_sequences
from coplay.llm.tokenizing import Encoder
from tests.llm.corpora import make_docs_df, random_text, read_table_rows

FRAGMENTS = [
    "It",
    "'s",
    "'",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
    "é",
    "\N{COMBINING CARON}",
    "J",
    "Σ",
]
FRAGMENTS += [
    "42",
    "...",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\N{GRINNING FACE}",
    "x" * 50,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer_json = (
        Path(queries.resolve_tokenizer_file())
        .with_name(request.param)
        .read_text("utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def document(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, bytes(4 * length))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encoder_matches_reference_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_small_batch_and_cache_sizes_do_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED", 50)
    texts = [random_text(random.Random(seed), seed * 7) for seed in range(30)]
    encoded = Encoder(Path(queries.resolve_tokenizer_file()).read_text("utf-8")).encode(
        pa.array(texts)
    )
    assert [[*np.frombuffer(ids, "<u4"), 1] for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_every_placement_minimises_the_sum_of_squared_level_counts():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)

    def sum_of_squares(level_counts: Counter) -> int:
        return sum(n * n for level, n in level_counts.items() if 0 < level < 20)

    for doc_id in range(2000):
        size, counts_before = rng.randint(1, 20), Counter(
            dict(enumerate(map(len, packer.levels)))
        )
        candidate_levels = [
            level for level in range(21 - size) if level == 0 or counts_before[level]
        ]
        min_cost = min(
            sum_of_squares(counts_before - Counter([level]) + Counter([level + size]))
            for level in candidate_levels
        )
        packer.place(document(doc_id, size))
        assert (
            sum_of_squares(Counter(dict(enumerate(map(len, packer.levels)))))
            == min_cost
        )


def test_open_windows_stay_bounded_when_no_documents_fit_together():
    packer = SumOfSquaresPacker(100, min_filler=1, max_open=50)
    window_lengths = []
    for window in packer.pack(document(doc_id, 60) for doc_id in range(1000)):
        assert sum(map(len, packer.levels)) <= 50
        window_lengths.append(sum(piece.length for piece in window))
    assert window_lengths == [100] * 600


def test_short_documents_can_be_packed_without_splitting():
    rng = random.Random(0)
    documents = [document(doc_id, rng.randint(1, 60)) for doc_id in range(5000)]
    windows = list(SumOfSquaresPacker(100, min_filler=100).pack(documents))
    assert sorted(piece for window in windows for piece in window) == documents
    assert sum(piece.length for piece in documents) > 0.99 * 100 * len(windows)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(random.Random(0), 20_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    sequences = pack_sequences(
        make_docs_df(spark, rows).repartition(3),
        queries.resolve_tokenizer_file(),
        capacity=64,
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 64 and not ids[sequence.n_tokens :].any()
        actual.update(
            (p.doc_id, p.start + i, ids[p.offset + i])
            for p in sequence.pieces
            for i in range(p.length)
        )
    assert actual == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_query_packs_all_documents_contiguously_with_little_padding(
    spark, data_root, ids_of
):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(data_root / "sf0.01", "documents")
    }
    pieces = queries.pack_documents(spark, str(data_root / "sf0.01")).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        make_docs_df(spark, []), queries.resolve_tokenizer_file()
    ).isEmpty()
