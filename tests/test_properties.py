"""Property tests of the merge and share rules against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from roadpulse.operators import normalize, reports
from roadpulse.schema import EVENT_SCHEMA, FEED_PROPERTY_FIELDS
from tests.test_normalize import FEATURE_SCHEMA

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["K1", "K2", "K2 ", " ", "0", "", None])
towns = st.sampled_from(["M1", "m1", " M1", None])
features = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), keys, towns, st.sampled_from(["2024-01-05", "junk", None])),
    max_size=25,
    unique_by=lambda f: (f[0], f[1]),
)


def _frame(spark, rows):
    data = [
        (src, pos, Row(**{f: {"UniqueIdentifier": k, "municipality": m, "occ_date": d}.get(f) for f in FEED_PROPERTY_FIELDS}), None)
        for src, pos, k, m, d in rows
    ]
    return spark.createDataFrame(data, FEATURE_SCHEMA)


stored_rows = st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3", "K4"]), towns), max_size=4, unique_by=lambda r: r[0])


@SETTINGS
@given(counts=st.lists(st.integers(1, 400), min_size=1, max_size=6))
def test_share_is_exactly_rounded_half_up(spark, counts):
    rows = [(f"K{g}-{i}", None, None, None, f"M{g}", None, None, None, None, None) for g, n in enumerate(counts) for i in range(n)]
    got = {r.municipality: r.percentage for r in reports.municipality_share(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    total = sum(counts)
    for g, n in enumerate(counts):
        exact = Fraction(100 * n, total)
        assert got[f"M{g}"] == math.floor(exact * 100 + Fraction(1, 2)) / 100
