"""Format canonical turns as training text with a loss mask, and parse them back.

A turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Inside a role or text, a ``<`` that
would start one of these markers becomes ``&lt;``, and an ``&`` that would start an escape sequence becomes
``&amp;``. Nothing else changes, so the escaping is reversible and no text can inject a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from coplay.operators.ranking import number_rows
from coplay.sources.scratch import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"


def escape(text: Column | str) -> Column:
    """Escape the template markers in a text."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;)", "&amp;"), "<(?=/?turn>|text>)", "&lt;"
    )


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape`."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", part_turns: int | None = 10_000
) -> DataFrame:
    """Apply the chat template to ``canonical_turns`` rows, returning ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of the text of each
    ``loss_role`` turn. Turns are ordered by ``place`` (nulls last), then ``index``, role and text. Duplicate
    turns are preserved, rows with a null ``conv_id`` form one conversation, texts are never truncated, and
    empty input returns no rows.

    Args:
        part_turns: Maximum turns per row. Longer conversations are split into rows numbered by ``part``
            from 0, so no task holds one in full. With ``None``, each conversation is one row.
    """
    sort_cols = [asc_nulls_last("place"), "index", "role", "text"]
    numbered = number_rows(
        materialize(turns.select("conv_id", "place", *sort_cols[1:])),
        "conv_id",
        sort_cols,
    )
    segments = numbered.select(
        "conv_id",
        (
            floor((col("position") - 1) / part_turns)
            if part_turns
            else lit(0).cast("long")
        ).alias("part"),
        "position",
        concat(lit(TURN_START), escape("role"), lit(TEXT_START)).alias("head"),
        escape("text").alias("body"),
        (col("role") == loss_role).alias("trained"),
    )
    segment = concat("head", "body", lit(TURN_END))
    end_offset = F.sum(length(segment)).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = struct(
        (end_offset - len(TURN_END) - length("body")).alias("start"),
        length("body").alias("length"),
    )
    with_spans = segments.withColumns(
        {"segment": segment, "span": when(col("trained"), span)}
    )
    return with_spans.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("position", "segment")))["segment"], ""
        ).alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs, one per turn."""

    def parse_segment(segment: Column) -> Column:
        role = substring_index(substring_index(segment, TEXT_START, 1), TURN_START, -1)
        text = substring_index(segment, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, TURN_END), lambda segment: segment != ""),
        parse_segment,
    )


def with_loss_texts(conversations: DataFrame) -> DataFrame:
    """Add a ``loss_texts`` column with the unescaped text of each span in ``loss_spans``."""

    def extract_span(span: Column) -> Column:
        # Prepend a byte order mark so the decoder does not consume a leading U+FEFF in the text as one.
        span_bytes = concat(
            lit(b"\0\0\xfe\xff"),
            substring("_wide", span["start"] * 4 + 1, span["length"] * 4),
        )
        return unescape(decode(span_bytes, "UTF-32"))

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
    encoded = conversations.withColumn(
        "_wide", explode(array(encode("formatted", "UTF-32")))
    )
    return encoded.withColumn("loss_texts", transform("loss_spans", extract_span)).drop(
        "_wide"
    )
