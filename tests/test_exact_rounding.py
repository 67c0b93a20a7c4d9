"""Exact ratio rounding against Python decimals, over large and negative values."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.functions.numbers import round_ratio

amounts = st.integers(min_value=-10**17, max_value=10**17).map(lambda c: Decimal(c).scaleb(-2))
counts = st.integers(min_value=1, max_value=10**12)


def expected(num, den, digits):
    with localcontext() as ctx:
        ctx.prec = 80
        # ROUND_HALF_UP in the decimal module rounds halves away from zero.
        return (num / den).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(amounts, counts), min_size=1, max_size=30))
def test_round_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)],
                               "i int, n decimal(20,2), d long")
    out = df.select("i", round_ratio(F.col("n"), F.col("d"), 2, T.DecimalType(22, 2)).alias("r"))
    got = {r["i"]: r["r"] for r in out.collect()}
    for i, (n, d) in enumerate(pairs):
        assert got[i] == expected(n, Decimal(d), 2)
