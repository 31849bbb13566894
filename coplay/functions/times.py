"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod


def epoch_micros(timestamp_col: str) -> Column:
    """Return the number of microseconds since 1970-01-01."""
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    width = lit(duration // timedelta(microseconds=1))
    return call_function(
        "div",
        epoch_micros(timestamp_col) - pmod(epoch_micros(timestamp_col), width),
        width,
    )
