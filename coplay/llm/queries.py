"""Predefined queries built on the corpus operators. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries read ``documents`` (``doc_id, text, source``), ``labels`` (``doc_id, quality, toxic``) and ``pages``
(``page_id, url, html``) from a directory of Parquet tables. A ``*_SQL`` constant holds the DuckDB reference
implementation that a query is tested against.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, regexp_extract

from coplay.llm import packing
from coplay.llm.exact_dedup import find_exact_duplicates
from coplay.llm.html_extraction import fit_weights, label_by_markup, main_text
from coplay.llm.lexicon_learning import learn_lexicon
from coplay.llm.line_dedup import deduplicate_lines
from coplay.llm.mixing import Mixture, cyclic_weights
from coplay.llm.simhash import find_near_duplicates
from coplay.llm.toxicity import THRESHOLD, Lexicon, toxicity
from coplay.llm.url_filter import HostReputation, UrlRule, classify_urls, url_path
from coplay.operators.joins import join_lookup
from coplay.sources.dataset import Dataset

TOKENIZER_NAME = "word_bpe_49k.json"

# Default mixture: round-robin source weights, budget as a multiple of the corpus size, and maximum repeats per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def held_out() -> Column:
    """Return a predicate that selects the 20% of document ids held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on ``docs``, excluding held-out labels."""
    return learn_lexicon(
        docs, Dataset(docs.sparkSession, data_dir).table("labels").filter(~held_out())
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build the default mixture of ``docs`` at :data:`MIX_BUDGET`."""
    return Mixture(docs, cyclic_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS)


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = Dataset(spark, data_dir).table("documents")
    lexicon = train_toxicity_lexicon(docs, data_dir)
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), toxicity(lexicon).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = Dataset(spark, data_dir).table("pages")
    extracted = pages.select(
        "page_id", "url", main_text(fit_weights(label_by_markup(pages))).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    docs = Dataset(spark, data_dir).table("documents")
    return packing.pieces(
        packing.pack_sequences(docs, resolve_tokenizer_file(tokenizer_dir))
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to host reputation.

    A trailing number in the URL path is treated as the page's ``doc_id``. The page is labelled
    bad if that document is labelled toxic or low quality. All other pages are unlabelled.
    """
    dataset = Dataset(spark, data_dir)
    pages = dataset.table("pages").select("page_id", "url")
    doc_id = regexp_extract(url_path(), r"/(\d+)(/|\.\w+)?$", 1).try_cast("long")
    labels = dataset.table("labels").select(
        "doc_id", expr("toxic = 1 OR quality = 0").alias("bad")
    )
    page_labels = join_lookup(
        pages.select("url", doc_id.alias("doc_id")), labels, "doc_id"
    )
    return (
        classify_urls(pages, HostReputation(page_labels), URL_RULES)
        .select("page.page_id", "*")
        .drop("page")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    shares = build_default_mixture(Dataset(spark, data_dir).table("documents")).shares(
        MIX_BUDGET
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return shares.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(Dataset(spark, data_dir).table("documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        col("keep_id").alias("component_id"),
    )


GROUP_EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM spaced
WINDOW same AS (PARTITION BY text)
"""


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and return each with its group's representative."""
    groups = find_exact_duplicates(Dataset(spark, data_dir).table("documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(Dataset(spark, data_dir).table("documents"))
