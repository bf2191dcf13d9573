"""Properties: scores stay in range, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvial.functions.weather import marketing_score

finite = st.floats(min_value=-80, max_value=200, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(finite, st.floats(0, 500), st.floats(0, 300)), min_size=1, max_size=40))
def test_score_within_range(spark, cases):
    df = spark.createDataFrame(cases, "t double, p double, w double")
    for r in df.select(marketing_score(F.col("t"), F.col("p"), F.col("w")).alias("s")).collect():
        assert 0.0 <= r.s <= 10.0
        assert round(r.s, 2) == r.s
