"""Model diagnostics, checked against hand-computed results."""

from __future__ import annotations

import math

from coplay.functions.numbers import floor_power_of_ten, floor_power_of_two
from tests.helpers import row_multiset, make_df

ENTRIES_SCHEMA = "model string, driver_item_id string, also_item_id string, rank int"
LABELLED_SCHEMA = f"user_id string, {ENTRIES_SCHEMA}, hits long"


def test_bucket_boundaries_are_exact_powers_of_two_and_ten(spark):
    counts = [1, 3, 4, 9, 10, 999, 1000, 2**49 - 1, 2**49, 10**15 - 1, 10**15]
    actual = make_df(spark, [(n,) for n in counts], "n long").select(
        "n", floor_power_of_two("n"), floor_power_of_ten("n")
    )
    assert set(row_multiset(actual)) == {
        (n, 2 ** (n.bit_length() - 1), 10 ** (len(str(n)) - 1)) for n in counts
    }
