"""Helpers for building and checking small synthetic corpora."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row digest group kept size draw stratum line lines terms host path page fingerprint _root a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate space-separated words from random syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that test each operator's handling of name collisions and quoting."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_docs_df(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return add_conflicting_columns(make_df(spark, list(rows), schema))


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
