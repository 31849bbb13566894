"""Convert chat records with different layouts into canonical turns.

A record is a JSON string or a variant built from an arbitrarily nested row. Its field paths are
hashed into a schema fingerprint. Each distinct fingerprint is matched once against declarative layouts,
and the matching layout defines how to extract the record's turns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    lower,
    map_entries,
    map_keys,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from coplay.llm.text import null_to_empty
from coplay.operators.joins import join_lookup
from coplay.sources.scratch import materialize

_MAX_PATH_DEPTH = 4
_TURNS_SCHEMA = "array<struct<place: bigint, role: string, text: string>>"

# Aliases for the user and assistant roles in public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _extract_field(value: Column, path: str, data_type: str = "string") -> Column:
    """Extract a variant field. Paths like ``parts[].text`` concatenate an array's texts or fall back to a string."""
    field, _, element_path = path.partition("[].")
    if not element_path:
        return try_variant_get(value, f"$.{field}", data_type)
    parts = transform(
        _extract_field(value, field, "array<variant>"),
        lambda part: _extract_field(part, element_path),
    )
    return coalesce(array_join(parts, ""), _extract_field(value, field))


def _build_turn(
    role: Column, text: Column, turn_number: Column | None = None
) -> Column:
    number_col = lit(turn_number).cast("long")
    return struct(
        number_col.alias("place"),
        null_to_empty(role).alias("role"),
        null_to_empty(text).alias("text"),
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, read from the ``text`` field. Any ``more`` field is appended after a blank line.

    An ``optional`` turn is omitted if it is missing or empty.
    """

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        text = concat_ws(
            "\n\n",
            *(
                nullif(_extract_field(record, p), lit(""))
                for p in (self.text, self.more)
                if p
            ),
        )
        return F.filter(
            array(_build_turn(lit(self.role), text)),
            lambda turn: (turn["text"] != "") | (not self.optional),
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns with a role field: one per element of the ``within`` array, or the record itself if that is unset.

    ``place`` is the field holding the turn number, and ``rename`` applies :data:`ROLE_ALIASES`.
    """

    role: str
    text: str
    within: str | None = None
    place: str | None = None
    rename: bool = True

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [
            f"{self.within}[].{path}" if self.within else path
            for path in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        role_map = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )

        def convert_message(message: Column) -> Column:
            role = _extract_field(message, self.role)
            role = (
                coalesce(try_element_at(role_map, lower(role)), lower(role))
                if self.rename
                else role
            )
            return _build_turn(
                role,
                _extract_field(message, self.text),
                self.place and _extract_field(message, self.place, "bigint"),
            )

        return transform(
            (
                _extract_field(record, self.within, "array<variant>")
                if self.within
                else array(record)
            ),
            convert_message,
        )


# If a record matches several layouts, the first takes precedence.
LAYOUTS: dict[str, Sequence[FixedRoleTurn | MessageTurns]] = {
    "message_parts": [
        FixedRoleTurn("system", "system", optional=True),
        MessageTurns("role", "content[].text", "messages"),
    ],
    "messages": [
        FixedRoleTurn("system", "system", optional=True),
        MessageTurns("role", "content", "messages"),
    ],
    "speakers": [
        FixedRoleTurn("system", "system", optional=True),
        MessageTurns("from", "value", "conversations"),
    ],
    "contents": [MessageTurns("role", "parts[].text", "contents")],
    "instruction": [
        FixedRoleTurn("system", "system", optional=True),
        FixedRoleTurn("user", "instruction", more="input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "instruction_response": [
        FixedRoleTurn("user", "instruction", more="context"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt_completion": [
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "prompt_response": [
        FixedRoleTurn("system", "system", optional=True),
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question_answer": [
        FixedRoleTurn("user", "question"),
        FixedRoleTurn("assistant", "answer"),
    ],
    "turn_row": [MessageTurns("role", "text", place="turn", rename=False)],
}


def field_paths(value: Column, depth: int = _MAX_PATH_DEPTH) -> Column:
    """Return a parsed record's distinct field paths, such as ``messages[].role``, up to ``depth`` levels deep."""
    fields = try_variant_get(value, "$", "map<string, variant>")
    empty_array = array().cast("array<string>")
    if depth == 1:
        return coalesce(map_keys(fields), empty_array)

    def collect_paths(field: Column) -> Column:
        elements = try_variant_get(field["value"], "$", "array<variant>")
        prefix = concat(field["key"], when(elements.isNull(), ".").otherwise("[]."))
        child_paths = transform(
            coalesce(elements, array(field["value"])),
            lambda child: field_paths(child, depth - 1),
        )
        prefixed_paths = transform(
            array_distinct(flatten(child_paths)), lambda path: concat(prefix, path)
        )
        return concat(array(field["key"]), prefixed_paths)

    return coalesce(flatten(transform(map_entries(fields), collect_paths)), empty_array)


def to_records(df: DataFrame) -> DataFrame:
    """Convert a DataFrame with ``conv_id`` and any other columns, flat or nested, to ``conv_id, record``."""
    return df.select("conv_id", to_variant_object(struct("*")).alias("record"))


def convert_records(
    records: DataFrame,
    layouts: dict[str, Sequence[FixedRoleTurn | MessageTurns]] = LAYOUTS,
) -> DataFrame:
    """Convert each ``conv_id, record`` row to ``conv_id, record, fingerprint, layout, turns``.

    A record that is null, is invalid JSON or matches no layout gets a null ``layout`` and no turns, so it
    can be counted and fixed. Fields that the layout does not reference are ignored.
    """
    records = records.select("conv_id", "record")
    is_string = dict(records.dtypes)["record"] == "string"
    parsed = records.withColumn(
        "parsed", try_parse_json("record") if is_string else col("record")
    )
    fingerprinted = parsed.withColumn("paths", sort_array(field_paths(col("parsed"))))
    fingerprinted = fingerprinted.withColumn("fingerprint", xxhash64("paths"))

    def has_required_paths(specs: Sequence[FixedRoleTurn | MessageTurns]) -> Column:
        return (
            size(
                array_except(
                    lit([path for spec in specs for path in spec.paths()]), "paths"
                )
            )
            == 0
        )

    first_match = coalesce(
        *(when(has_required_paths(specs), name) for name, specs in layouts.items())
    )
    layout_lookup = materialize(
        fingerprinted.select("fingerprint", "paths")
        .distinct()
        .select("fingerprint", first_match.alias("layout"))
    )
    turn_exprs = [
        when(
            col("layout") == name,
            concat(*(spec.turns(col("parsed")) for spec in specs)),
        )
        for name, specs in layouts.items()
    ]
    return join_lookup(fingerprinted, layout_lookup, "fingerprint", "left").select(
        "conv_id",
        "record",
        "fingerprint",
        "layout",
        coalesce(*turn_exprs, array().cast(_TURNS_SCHEMA)).alias("turns"),
    )


def canonical_turns(
    records: DataFrame,
    layouts: dict[str, Sequence[FixedRoleTurn | MessageTurns]] = LAYOUTS,
) -> DataFrame:
    """Explode the output of :func:`convert_records` into one ``conv_id, place, index, role, text`` row per turn.

    ``place`` is the turn number from the source record, if any, and ``index`` is the turn's position in the
    record. A null role or text becomes an empty string.
    """
    turns = convert_records(records, layouts).select(
        "conv_id", posexplode_outer("turns").alias("index", "turn")
    )
    return turns.filter("index IS NOT NULL").select(
        "conv_id", "turn.place", "index", "turn.role", "turn.text"
    )
