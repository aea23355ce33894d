"""Randomized check of the daily price history against a plain-Python computation."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.operators import history
from pricelens.schemas import HISTORY_COLUMNS, OBSERVATION_SCHEMA

# Made-up observations: few ids, names and days so groups repeat, collide and leave gaps.
PRICES = [0.0, 0.01, 0.1, 0.2, 0.3, 1.5, 19.99, 20.0, 99.95, 1234.5678]
RATINGS = [1.0, 3.5, 4.2, 5.0]
TIMES = ["00:00:00", "12:30:00", "23:59:59.999999"]

observation = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["n1", "n2"]),
    st.sampled_from(["c1", "c2", None]),
    st.one_of(st.none(), st.sampled_from(PRICES)),
    st.one_of(st.none(), st.sampled_from(RATINGS)),
    st.integers(1, 6),
    st.sampled_from(TIMES),
)


def _mean(values):
    if not values:
        return None, None
    units = sum(round(v * 10000) for v in values)
    return float(units) / (float(len(values)) * 10000.0), Fraction(units, len(values))


def brute_history(raw):
    groups = defaultdict(list)
    for pid, name, cat, price, rating, day, _ in raw:
        groups[(pid, name, cat, dt.date(2024, 1, day))].append((price, rating))
    per_id = defaultdict(list)
    for (pid, name, cat, day), vals in groups.items():
        prices = [p for p, _ in vals if p is not None]
        avg, exact = _mean(prices)
        avg_rating, _ = _mean([r for _, r in vals if r is not None])
        low, high = (min(prices), max(prices)) if prices else (None, None)
        per_id[pid].append((day, name, cat, avg, low, high, avg_rating, exact))
    out = []
    for pid, days in per_id.items():
        days.sort(key=lambda d: (d[0], d[1], d[2] is None, d[2] or ""))
        prev_avg, prev_exact = None, None
        for k, (day, name, cat, avg, low, high, avg_rating, exact) in enumerate(days):
            change = avg - prev_avg if avg is not None and prev_avg is not None else None
            trend = "NO_CHANGE"
            if k > 0 and exact is not None and prev_exact is not None:
                if exact < prev_exact:
                    trend = "PRICE_DROP"
                elif exact > prev_exact:
                    trend = "PRICE_INCREASE"
            out.append((pid, name, cat, day, avg, low, high, avg_rating, prev_avg, change, trend))
            prev_avg, prev_exact = avg, exact
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None)
@given(st.lists(observation, min_size=1, max_size=25))
def test_history_equals_brute_force(spark, raw):
    rows = [
        (pid, name, cat, price, 10.0, rating, 1, f"2024-01-{day:02d} {clock}", "s")
        for pid, name, cat, price, rating, day, clock in raw
    ]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in history.price_history(df).select(*HISTORY_COLUMNS).collect()), key=repr)
    assert got == brute_history(raw)
