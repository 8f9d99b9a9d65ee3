"""Exact arithmetic and field parsing against plain-Python computations, on generated values."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import utc_day, wei_to_eth

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**37) + 1, max_value=10**37 - 1), min_size=1, max_size=200))
def test_ether_is_wei_divided_exactly(spark, values):
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,0)")
    got = [r[0] for r in df.select(wei_to_eth("v")).collect()]
    assert got == [Decimal(f"{v}E-18") for v in values]


FIELD = re.compile(r"^[ \t\r]*[+-]?[0-9]+[ \t\r]*$")


def _expected_bigint(text):
    if text is None or not FIELD.match(text):
        return None
    value = int(text.strip(" \t\r"))
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(st.lists(st.integers(min_value=-(10**10), max_value=10**10), min_size=1, max_size=200))
def test_utc_day_is_floor_division(spark, seconds):
    import datetime as dt

    df = spark.createDataFrame([(s,) for s in seconds], "t bigint")
    got = [r[0] for r in df.select(utc_day("t")).collect()]
    assert got == [dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400) for s in seconds]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=30), st.one_of(st.none(), st.integers(min_value=0, max_value=10**25))),
        min_size=1,
        max_size=120,
    ),
    st.integers(min_value=1, max_value=40),
    st.integers(min_value=1, max_value=6),
)
def test_trailing_means_match_exact_arithmetic(spark, rows, n, parts):
    import math
    from fractions import Fraction

    from ledgerlens.operators.rolling import trailing_means

    df = spark.createDataFrame([(t, None if v is None else Decimal(v)) for t, v in rows], "t bigint, v decimal(38,0)")
    out = trailing_means(df, order_by=["t"], sums={"m": F.col("v")}, n=n, partitions=parts)
    got = [r.m for r in out.orderBy("row_index").collect()]
    values = [v for _, v in sorted(rows, key=lambda r: (r[0], math.inf if r[1] is None else r[1]))]
    expected = []
    for i in range(len(values)):
        frame = values[i - n + 1 : i + 1] if i + 1 >= n else None
        expected.append(None if frame is None or None in frame else float(Fraction(sum(frame), n)))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None) == (e is None)
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-12)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**26), min_size=1, max_size=200))
def test_ether_doubles_are_rounded_once(spark, values):
    from fractions import Fraction

    from ledgerlens.functions import wei_to_eth_double

    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,0)")
    got = [r[0] for r in df.select(wei_to_eth_double("v")).collect()]
    assert got == [float(Fraction(v, 10**18)) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.text(alphabet=st.characters(blacklist_characters="\n", blacklist_categories=("Cs",)), max_size=12),
            st.integers(min_value=0, max_value=10**37),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_keyed_tsv_round_trip(spark, rows):
    import tempfile

    from pyspark.sql import types as T

    from ledgerlens.sources.text import read_keyed_tsv, write_keyed_tsv

    df = spark.createDataFrame([(k, Decimal(v)) for k, v in rows], "address string, total_wei decimal(38,0)")
    path = tempfile.mkdtemp(prefix="ledgerlens-tsv-") + "/t"
    write_keyed_tsv(df, "address", "total_wei", path)
    back = read_keyed_tsv(spark, path, "address", "total_wei", T.DecimalType(38, 0)).collect()
    # An empty key reads back as NULL: the format writes NULL as an empty key.
    assert sorted((r.address or "", r.total_wei) for r in back) == sorted((k, Decimal(v)) for k, v in rows)
