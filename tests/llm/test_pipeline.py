"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from coplay.sources.scratch import materialize
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import make_docs_df, random_text

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows) -> str:
    make_docs_df(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 3000 if n == 1 else 200), ["b", "a", None][n % 3])
        for n in range(60)
    ]
    # Add a synthetic toxic document, an exact duplicate, a near duplicate and a row with null text.
    rows += [
        (60, "you 1diot, you m0ron", "a"),
        (61, rows[0][1].replace(" ", "\n"), "b"),
        (62, rows[1][1] + " x", "a"),
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, (63, None, "a")])

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    doc_ids = [row_multiset(df, "doc_id") for df in stage_dfs]
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    assert [list(doc_ids[n] - doc_ids[n + 1]) for n in range(3)] == [
        [(60,)],
        [(61,)],
        [(62,)],
    ]
    assert set(doc_ids[4]) < set(doc_ids[3]) and max(doc_ids[4].values()) == 2
    assert row_multiset(stage_dfs[5].filter("start = 0"), "doc_id") == doc_ids[4]
    assert (
        row_multiset(corpus_pipeline.run(spark, data_dir).filter("start = 0"), "doc_id")
        == doc_ids[4]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
