"""Text normalization, lexicon matching and lexicon learning. The insults and obfuscations are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from coplay.llm import queries
from coplay.llm.folding import fold
from coplay.llm.lexicon_learning import learn_lexicon
from coplay.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    toxicity,
)
from coplay.sources.dataset import Dataset
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import make_docs_df, random_text, read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER!!",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lösér",
        "lo\N{ZERO WIDTH SPACE}ser",
        "@loser",
        "a_loser",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert LexiconMatcher(["loser"], []).count(fold(f"you, {disguise}.")) == {0: 1}


def test_numbers_longer_words_and_exceptions_do_not_match():
    matcher = LexiconMatcher(
        ["ass", "trash", "idiot*", "go away"], ["trash can", "idiot proof"]
    )
    assert not matcher.count(
        fold("A class of 455 got an idiot-proof Trash  Can to assess")
    )
    assert matcher.count(fold("trash trash can trash candy, 1d10ts: go\naway")) == {
        1: 2,
        2: 1,
        3: 1,
    }


def test_literal_terms_are_accent_sensitive():
    matcher = LexiconMatcher(["pâte", "pate*"], [], literal=["pâte"])
    assert matcher.count(
        fold("PÂTE pâté pate pa\N{COMBINING CIRCUMFLEX ACCENT}te")
    ) == {0: 2, 1: 4}


@given(st.lists(st.text("ab", min_size=1, max_size=3)))
def test_automaton_counts_match_naive_search(words):
    bigrams = list(zip(words, words[1:]))
    expected = {
        0: words.count("a"),
        1: sum(word.startswith("ab") for word in words),
        2: bigrams.count(("a", "a")),
    }
    assert LexiconMatcher(["a", "ab*", "a a"], []).count(" ".join(words)) == Counter(
        expected
    )


def test_scores_decrease_with_length_and_cover_full_text(spark):
    filler = "plain words " * 50_000
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "you idiot " + filler),
        (4, "an idiot-proof lock"),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = make_docs_df(
        spark, [*clean_rows, (5, "you idiot"), (6, filler + "you idiot " * 1000)]
    )
    filtered_docs = drop_toxic(docs)
    assert (filtered_docs.columns, row_multiset(filtered_docs, "doc_id", "text")) == (
        docs.columns,
        Counter(clean_rows),
    )
    assert all(
        0 < row[0] < 0.05 for row in docs.select(toxicity(Lexicon({}))).collect()
    )
    assert drop_toxic(docs.limit(0)).isEmpty()


def test_learns_stems_in_unknown_language(spark):
    rng = random.Random(0)

    def make_text(toxic: bool) -> str:
        insults = (
            rng.choice(["zorg", "quax", "wyrm"]) + random_text(rng, 1)
            for _ in range(4 * toxic)
        )
        return " ".join([random_text(rng, rng.randint(20, 150)), *insults])

    docs = make_docs_df(
        spark,
        [(n, make_text(n % 8 == 0)) for n in range(900)]
        + [(None, "no id"), (901, None)],
    )
    labels = make_df(
        spark,
        [(n, int(n % 8 == 0)) for n in range(600)] + [(None, 1), (700, None), (901, 0)],
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(docs, labels, Lexicon({}), max_labels=500)
    assert len(lexicon.weights) == 3
    assert row_multiset(docs, "doc_id") - row_multiset(
        drop_toxic(docs, lexicon), "doc_id"
    ) == Counter((n,) for n in range(0, 900, 8))
    assert (
        learn_lexicon(docs, labels.filter("toxic = 0"))
        == learn_lexicon(docs.limit(0), labels)
        == ENGLISH_LEXICON
    )


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    rows = queries.score_toxicity(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion[1, 1] > 0.95 * (confusion[1, 1] + confusion[0, 1]) and confusion[
        1, 1
    ] > 0.9 * (confusion[1, 1] + confusion[1, 0])


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    docs = dataset.table("documents")
    labels = dataset.table("labels")
    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.train_toxicity_lexicon(
        docs.repartition(3), str(tmp_path)
    ) == queries.train_toxicity_lexicon(docs, dataset.folder)
