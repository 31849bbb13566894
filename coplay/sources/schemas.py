"""Explicit schemas for the tables and files that the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def rules_schema(metric_type: DataType) -> StructType:
    """Build the association rule schema, using ``metric_type`` for support, confidence and lift."""
    return _schema(
        antecedent=StringType(),
        consequent=StringType(),
        support=metric_type,
        confidence=metric_type,
        lift=metric_type,
    )


PLAYS = _schema(user_id=StringType(), item_id=StringType(), play_count=IntegerType())
CATALOG = _schema(
    item_id=StringType(),
    title=StringType(),
    artist_name=StringType(),
    release_date=StringType(),
)
USERS = _schema(user_id=StringType())
RULES = rules_schema(FloatType())
ARCHIVED_LINES = _schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)
ERROR_LOG = _schema(file_name=StringType(), raw_line=StringType(), reason=StringType())
DELIVERED_PLAYS = StructType([*PLAYS, StructField("file_name", StringType())])
LISTENS = _schema(
    event_id=LongType(),
    user_id=StringType(),
    item_id=StringType(),
    played_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)
