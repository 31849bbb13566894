"""Column expressions over documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    xxhash64,
)

# ASCII whitespace: space and the control characters from tab to carriage return. A word is a run of non-whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def word_count(column: Column | str = "text") -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return regexp_count(null_to_empty(column), lit(WORD_PATTERN)).cast("long")


def collapse_whitespace(column: Column | str = "text") -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, which avoids most replacements."""
    return regexp_replace(
        null_to_empty(column), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def document_key() -> Column:
    """Build a compact row key that uses a text hash to disambiguate null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
