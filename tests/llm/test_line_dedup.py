"""Tests for line deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrameWriter

from coplay.llm import queries
from coplay.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from coplay.llm.line_matching import LineMatching
from tests.helpers import row_multiset
from tests.llm.corpora import (
    assert_no_python_udfs,
    reference_components,
    make_docs_df,
    random_text,
    read_table_rows,
)


def jaccard(a: str, b: str) -> float:
    x, y = (
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        for line in (a, b)
    )
    return len(x & y) / len(x | y)


def add_typo(rng: random.Random, line: str) -> str:
    position = rng.randrange(1, len(line) - 1)
    return line[:position] + rng.choice("XYé\N{GRINNING FACE}") + line[position + 1 :]


def test_connected_components_match_brute_force(spark, tiny_limits):
    rng, lines = random.Random(0), []
    for size in (80, 25, 5, 2, 1, 1):
        cluster = [random_text(rng, 25)]
        while len(cluster) < size:
            line = add_typo(rng, rng.choice(cluster))
            cluster.append(add_typo(rng, line) if rng.random() < 0.5 else line)
        lines += rng.sample(cluster, max(size * 3 // 4, 1))
    lines += rng.choices(lines, k=20)
    rng.shuffle(lines)
    lines_by_pos = {divmod(index, 7): line for index, line in enumerate(lines)}
    components = reference_components(
        lines_by_pos,
        [
            (a, b)
            for a, b in combinations(lines_by_pos, 2)
            if jaccard(lines_by_pos[a], lines_by_pos[b]) >= 0.8
        ],
    )
    assert 15 < len(set(components.values())) < 70

    docs_df = make_docs_df(
        spark,
        [
            (start // 7, "\n".join(lines[start : start + 7]))
            for start in range(0, len(lines), 7)
        ],
    )
    duplicates_df = find_duplicate_lines(
        docs_df, LineMatching(trios=6, half_rows=1, tile_lines=8)
    )
    assert row_multiset(duplicates_df, "key.doc_id", "number") == Counter(
        pos for pos, root in components.items() if pos != root
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = random.Random(1)
    lines = [random_text(rng, 60).replace(" ", "-")[:107] for _ in range(800)]
    rows = [
        (n, f"{line}\n{line[: 87 if n < 600 else 86]}") for n, line in enumerate(lines)
    ]
    assert {jaccard(*text.split("\n")) for _, text in rows} == {0.8, 0.79}
    matched_doc_ids = row_multiset(
        find_duplicate_lines(make_docs_df(spark, rows)), "key.doc_id"
    )
    assert (
        LineMatching().recall > 0.99
        and len(matched_doc_ids) > 0.975 * 600
        and max(matched_doc_ids) < (600,)
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 30_000)
    rows = [
        (1, "a\n\nb\n \na"),
        (2, None),
        (3, ""),
        (4, " b\r\n\nc"),
        (5, long_text),
        (6, long_text + "!"),
        (None, "c\nd"),
    ]
    rows += [(7, "e\na")] * 2
    expected = [
        (1, "a\n\nb\n ", 5),
        (2, None, 0),
        (3, "", 1),
        (4, "\nc", 3),
        (5, long_text, 1),
        (6, "", 1),
        (None, "d", 2),
    ]
    result_df = deduplicate_lines(make_docs_df(spark, rows))
    assert row_multiset(result_df, "doc_id", "text", "n_lines") == Counter(
        expected + [(7, "e", 2)] * 2
    )
    assert deduplicate_lines(make_docs_df(spark, [])).isEmpty()


def test_query_keeps_all_documents_and_removes_duplicate_lines(spark, data_root):
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_table_rows(data_root / "sf0.001", "documents")
    }
    result_df = queries.remove_repeated_lines(spark, str(data_root / "sf0.001"))
    assert_no_python_udfs(result_df)
    line_counts = Counter()
    for row in result_df.collect():
        assert row.text == "\n".join(
            line
            for n, line in enumerate(lines_by_doc.pop(row.doc_id))
            if n not in row.removed
        )
        line_counts.update(filter(None, map(str.strip, row.text.split("\n"))))
    assert not lines_by_doc and set(line_counts.values()) == {1}


def test_deduplicates_large_cluster_without_python_udfs(spark, monkeypatch):
    rng = random.Random(3)
    original_write = DataFrameWriter.parquet
    base = random_text(rng, 60).replace(" ", "-")[:120]
    lines = [add_typo(rng, base) for _ in range(40)] + [
        add_typo(rng, add_typo(rng, base)) for _ in range(120)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(lines[a], lines[b]) >= 0.85
    ]

    def checked_write(writer, *args, **options):
        assert_no_python_udfs(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    duplicates_df = find_duplicate_lines(
        make_docs_df(spark, enumerate(lines)),
        LineMatching(0.85, trios=3, half_rows=1, tile_lines=16),
    )
    expected = [
        (doc_id,)
        for doc_id, root in reference_components(range(len(lines)), edges).items()
        if doc_id != root
    ]
    assert expected and row_multiset(duplicates_df, "key.doc_id") == Counter(expected)
