"""Tests that Rice coding round-trips arbitrary unsigned 64-bit integers."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scorekit.llm import rice


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1), min_size=1))
@example([2**64 - 1] * 3)
@example([0, 2**64 - 1])
def test_pack_unpack_round_trip(values):
    assert rice.unpack(rice.pack(np.array(values, np.uint64))).tolist() == values
    sorted_values = np.array(sorted(values), np.uint64)
    assert rice.unpack_ascending(rice.pack_ascending(sorted_values)).tolist() == sorted(
        values
    )
