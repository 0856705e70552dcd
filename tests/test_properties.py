"""Property tests of the exact rounding helpers against rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from airlake.functions import mean_half_away, mean_half_up

PAIRS = st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)),
                 min_size=1, max_size=200)


def _half_away(q: Fraction, digits: int) -> Fraction:
    scaled = abs(q) * 10 ** digits
    whole = math.floor(scaled + Fraction(1, 2))
    return Fraction(whole if q >= 0 else -whole, 10 ** digits)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_means_round_like_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select(mean_half_away("s", "c").alias("a0"), mean_half_away("s", "c", 1).alias("a1"),
                    mean_half_up("s", "c").alias("up")).collect()
    for (s, c), row in zip(pairs, got):
        q = Fraction(s, c)
        assert row.a0 == _half_away(q, 0)
        assert row.a1 == float(_half_away(q, 1))
        assert row.up == math.floor(q + Fraction(1, 2))
