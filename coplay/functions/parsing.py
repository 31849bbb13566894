"""Strict string casts and parsing of tab-separated fields with optional quoting.

Spark's CSV reader is too permissive for input validation: it accepts ``NaN`` and ``1f`` as floats,
accepts digits of any script as integers, and silently repairs malformed quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Accepted numeric formats.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# A field is quoted, starts with a non-quote character, or is empty. Possessive quantifiers
# keep matching linear and avoid a stack overflow on very long lines.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^"\t][^\t]*+|)\t'
_RECORD = rf"\A(?:{_FIELD})++\z"


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the string expression ``expr``, yielding null for malformed values.

    Returns SQL rather than a Column so that it can also be used in a view definition.
    """
    if isinstance(data_type, StringType):
        return expr
    cast_sql = f"try_cast({expr} AS {data_type.simpleString()})"
    if isinstance(data_type, (IntegralType, FractionalType)):
        pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
        return (
            f"CASE WHEN {expr} RLIKE {sql_string_literal(pattern)} THEN {cast_sql} END"
        )
    return cast_sql


def split_quoted_fields(line: Column) -> Column:
    """Split a line into tab-separated fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit("\t"))
    return when(~line.contains('"'), split(line, "\t")).when(
        terminated.rlike(_RECORD), regexp_extract_all(terminated, lit(_FIELD), 1)
    )


def unquote(field: Column) -> Column:
    """Unquote a field from :func:`split_quoted_fields`, returning null if it is empty."""
    inner = field.substr(lit(2), length(field) - 2)
    text = when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)
