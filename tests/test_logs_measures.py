import os
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.formatting import fixed6


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


MEASURES = ["4,10,70,3", "9,1,12,-6", "4,15,95,8", "9,1,40,2", "9,3,40,2", "6,50,11,0"]


def reference_fixed6(total, n):
    q = Fraction(abs(total), n)
    scaled = q * 1_000_000
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = "-" if total < 0 else ""
    return f"{sign}{whole // 1_000_000}.{whole % 1_000_000:06d}"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**62), 2**62), st.integers(1, 10**12)), min_size=1, max_size=30))
def test_six_decimals_match_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "s BIGINT, n BIGINT")
    got = [r.t for r in df.select(fixed6(F.col("s"), F.col("n")).alias("t")).collect()]
    assert got == [reference_fixed6(s, n) for s, n in pairs]


def test_six_decimal_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2_000_000), (-1, 2_000_000), (2, 3), (0, 5)], "s BIGINT, n BIGINT")
    got = [r.t for r in df.select(fixed6(F.col("s"), F.col("n")).alias("t")).collect()]
    assert got == ["0.000001", "-0.000001", "0.666667", "0.000000"]


def reference_int(text, bits):
    """Optional sign then ASCII digits, within the signed range of ``bits``."""
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


FIELDS = st.one_of(
    st.text(alphabet="+-0123456789 .x\t", max_size=12),
    st.sampled_from(["2147483647", "2147483648", "-2147483648", "-2147483649", "9223372036854775807",
                     "9223372036854775808", "+0", "-0", "007", "٢٠٠"]),
)
