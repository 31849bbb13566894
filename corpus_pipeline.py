"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir``
is the dataset directory. All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.llm.exact_dedup import drop_exact_duplicates
from coplay.llm.packing import pack_sequences, pieces
from coplay.llm.queries import (
    MIX_BUDGET,
    build_default_mixture,
    resolve_tokenizer_file,
    train_toxicity_lexicon,
)
from coplay.llm.simhash import drop_near_duplicates
from coplay.llm.toxicity import drop_toxic
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_lexicon(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its mixture target."""
    return build_default_mixture(docs).documents(MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the position of each document segment."""
    return pieces(pack_sequences(docs, resolve_tokenizer_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under the shared scratch root."""
    docs = Dataset(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
    return docs
