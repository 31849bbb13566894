"""Bit packing for arrays of small non-negative integers, using only the bit width the largest value needs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr


def pack_bits(values: str, width: int) -> Column:
    """Pack the array given by the SQL expression ``values`` into 64-bit words, with ``width`` bits per value."""
    first_index = f"int(word * 64 div {width})"
    bit_offset = f"(word * 64 % {width})"
    terms = [f"shiftrightunsigned(bigint({values}[{first_index}]), {bit_offset})"]
    for step in range(1, math.ceil(64 / width) + 1):
        shift = f"{step * width} - {bit_offset}"
        terms.append(
            f"if({shift} < 64, shiftleft(coalesce(get({values}, {first_index} + {step}), 0L), {shift}), 0L)"
        )
    words = f"array_repeat(0, int((size({values}) * {width} + 63) div 64))"
    return expr(f"transform({words}, (blank, word) -> {' | '.join(terms)})")


def unpack_bits(words: str, index: str, width: int) -> Column:
    """Return the value at the zero-based ``index`` from ``words`` packed by :func:`pack_bits`."""
    word_index = f"shiftright({index} * {width}, 6)"
    bit_offset = f"(({index} * {width}) & 63)"
    low_bits = f"shiftrightunsigned({words}[{word_index}], {bit_offset})"
    high_bits = f"shiftleft(shiftleft(coalesce(get({words}, {word_index} + 1), 0L), 1), 63 - {bit_offset})"
    return expr(f"({low_bits} | {high_bits}) & {2**width - 1}L")
