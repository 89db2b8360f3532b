"""Property tests on random small inputs, with repeated keys and NULLs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songstar.operators.dedup import first_per_key, last_per_key
from songstar.operators.matching import exact_number_key

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),           # key, NULL included
        st.sampled_from(["f1", "f2"]),                      # file
        st.integers(min_value=0, max_value=50),             # line
        st.one_of(st.none(), st.text(max_size=3)),          # value, NULL included
    ),
    min_size=1, max_size=25, unique_by=lambda r: (r[1], r[2]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_first_and_last_per_key_match_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, f string, n int, v string")
    first, last = {}, {}
    for k, f, n, v in sorted(rows, key=lambda r: (r[1], r[2])):
        first.setdefault(k, v)
        last[k] = v
    got_first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["f", "n"], ["v"]).collect()}
    got_last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["f", "n"], ["v"]).collect()}
    assert got_first == first and got_last == last


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([0.0, -0.0])), min_size=2, max_size=12))
def test_exact_number_key_is_equal_exactly_when_the_numbers_are(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    keys = [r[0] for r in df.select(exact_number_key(F.col("x"))).collect()]
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            same = (a == b) or (math.isnan(a) and math.isnan(b))
            assert (keys[i] == keys[j]) == same, (a, b, keys[i], keys[j])
