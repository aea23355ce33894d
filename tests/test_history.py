import datetime as dt

import pytest

from pricelens.operators import history, reports, staging
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.sources.tables import read_observations
from tests.oracle import check

D = dt.date

# Hand-made observations covering gaps, NULLs, first rows, shared names and a zero list price.
EDGE_ROWS = [
    ("P1", "Lamp", "Home", 100.0, 100.0, 4.0, 1, "2024-01-01 08:00:00", "test"),
    ("P1", "Lamp", "Home", 90.0, 100.0, 5.0, 1, "2024-01-01 23:59:59.999999", "test"),
    ("P1", "Lamp", "Home", 80.0, 100.0, 4.0, 1, "2024-01-02 00:00:00", "test"),
    ("P1", "Lamp", "Home", 80.0, 100.0, 4.0, 1, "2024-01-05 12:00:00", "test"),
    ("P1", "Lamp", "Home", None, 100.0, None, 1, "2024-01-06 12:00:00", "test"),
    ("P1", "Lamp", "Home", 70.0, 100.0, 4.0, 1, "2024-01-07 12:00:00", "test"),
    ("P1", "Lamp", "Home", 110.0, 100.0, 4.0, 1, "2024-01-08 12:00:00", "test"),
    ("P2", 'Screen 27"', None, 50.0, 0.0, 3.0, 1, "2024-01-01 12:00:00", "test"),
    ("P2", 'Screen 27"', None, 45.0, 0.0, 3.0, 1, "2024-01-02 12:00:00", "test"),
    ("P3", "Lamp", "Home", 20.0, 25.0, 2.0, 1, "2024-01-01 12:00:00", "test"),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, OBSERVATION_SCHEMA)


def test_edge_history(edge):
    rows = {
        (r.product_id, r.price_date): r
        for r in history.price_history(edge).collect()
    }
    expect = [
        ("P1", D(2024, 1, 1), 95.0, None, None, "NO_CHANGE"),
        ("P1", D(2024, 1, 2), 80.0, 95.0, -15.0, "PRICE_DROP"),
        ("P1", D(2024, 1, 5), 80.0, 80.0, 0.0, "NO_CHANGE"),
        ("P1", D(2024, 1, 6), None, 80.0, None, "NO_CHANGE"),
        ("P1", D(2024, 1, 7), 70.0, None, None, "NO_CHANGE"),
        ("P1", D(2024, 1, 8), 110.0, 70.0, 40.0, "PRICE_INCREASE"),
        ("P2", D(2024, 1, 1), 50.0, None, None, "NO_CHANGE"),
        ("P2", D(2024, 1, 2), 45.0, 50.0, -5.0, "PRICE_DROP"),
        ("P3", D(2024, 1, 1), 20.0, None, None, "NO_CHANGE"),
    ]
    assert len(rows) == len(expect)
    for pid, day, avg, prev, change, trend in expect:
        r = rows[(pid, day)]
        assert (r.avg_price, r.prev_price, r.price_change, r.price_trend) == (avg, prev, change, trend)
    first = rows[("P1", D(2024, 1, 1))]
    assert (first.min_price, first.max_price, first.avg_rating) == (90.0, 100.0, 4.5)


def test_edge_reports(edge):
    hist = history.price_history(edge)
    kpis = reports.dashboard_kpis(hist).collect()[0]
    assert (kpis.total_products, kpis.price_drop_count, kpis.avg_price_drop, kpis.category_count) == (2, 2, 10.0, 2)
    stats = {r.category: r for r in reports.category_stats(hist).collect()}
    assert stats["Home"].avg_price == pytest.approx(455 / 6)
    assert (stats["Home"].lowest_price, stats["Home"].highest_price, stats["Home"].product_count) == (20.0, 110.0, 2)
    assert (stats[None].avg_price, stats[None].lowest_price, stats[None].highest_price, stats[None].product_count) == (
        47.5,
        45.0,
        50.0,
        1,
    )
    assert [tuple(r) for r in reports.products_per_category(edge).collect()] == [("Home", 1)]
    assert tuple(reports.price_range(edge).collect()[0]) == (20.0, 110.0)
    top = reports.top_price_drops(hist).collect()
    assert [(r.product_id, r.price_change) for r in top] == [("P1", -15.0), ("P2", -5.0)]


def test_edge_discount(edge):
    got = [r.discount_pct for r in staging.stage_products(edge).collect()]
    assert got == [0.0, 10.0, 20.0, 20.0, None, 30.0, -10.0, None, None, 20.0]


def test_empty_and_no_drops(spark):
    empty = spark.createDataFrame([], OBSERVATION_SCHEMA)
    hist = history.price_history(empty)
    assert hist.count() == 0
    k = reports.dashboard_kpis(hist).collect()[0]
    assert (k.total_products, k.price_drop_count, k.avg_price_drop, k.category_count) == (0, 0, None, 0)
    flat = spark.createDataFrame(
        [("A", "a", "c", 5.0, 5.0, 1.0, 1, "2024-01-0%d 00:00:00" % d, "s") for d in range(1, 4)], OBSERVATION_SCHEMA
    )
    assert reports.top_price_drops(history.price_history(flat)).count() == 0
    assert reports.avg_price_drop(history.price_history(flat)).collect()[0][0] is None


def test_two_names_one_day_and_ties(spark):
    rows = [
        ("A", "beta", "c", 10.0, 10.0, 1.0, 1, "2024-01-01 00:00:00", "s"),
        ("A", "alpha", "c", 12.0, 10.0, 1.0, 1, "2024-01-01 01:00:00", "s"),
        ("A", "alpha", None, 11.0, 10.0, 1.0, 1, "2024-01-01 02:00:00", "s"),
    ]
    hist = history.price_history(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    got = [(r.product_name, r.category, r.prev_price) for r in hist.orderBy("product_name", "category").collect()]
    # Order within the id: alpha/c, alpha/NULL, beta/c.
    assert sorted(got, key=lambda x: (x[0], x[1] is None)) == [("alpha", "c", None), ("alpha", None, 12.0), ("beta", "c", 11.0)]
    tied = [
        (f"T{i:02d}", "t", "c", p, 10.0, 1.0, 1, f"2024-01-0{d} 00:00:00", "s")
        for i in range(12)
        for d, p in ((1, 10.0), (2, 9.0))
    ]
    top = reports.top_price_drops(history.price_history(spark.createDataFrame(tied, OBSERVATION_SCHEMA))).collect()
    assert [r.product_id for r in top] == [f"T{i:02d}" for i in range(10)]


def test_equal_multisets_give_equal_means(spark):
    # The same prices in another order and split must give bit-equal means.
    prices = [0.1, 0.2, 0.7, 19.99, 0.03]
    a = [("X", "n", "c", p, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s") for p in prices]
    b = [("X", "n", "c", p, 1.0, 1.0, 1, "2024-01-02 00:00:00", "s") for p in reversed(prices)]
    df = spark.createDataFrame(a + b, OBSERVATION_SCHEMA).repartition(5)
    rows = history.price_history(df).orderBy("price_date").collect()
    assert rows[0].avg_price == rows[1].avg_price
    assert rows[1].price_change == 0.0 and rows[1].price_trend == "NO_CHANGE"


def test_history_matches_oracle(spark, sf_dir):
    obs = read_observations(spark, sf_dir)
    check(history.price_history(obs), history.PRICE_HISTORY_SQL, sf_dir)


def test_history_laws(spark, sf_dir):
    from pyspark.sql import functions as F

    obs = read_observations(spark, sf_dir)
    hist = history.price_history(obs)
    bad = hist.filter((F.col("min_price") > F.col("avg_price")) | (F.col("avg_price") > F.col("max_price"))).count()
    assert bad == 0
    shuffled = history.price_history(obs.repartition(7, "source").sortWithinPartitions("price"))
    assert hist.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(hist).count() == 0


def test_history_plan_has_one_window(spark, sf_dir):
    hist = history.price_history(read_observations(spark, sf_dir))
    plan = hist._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window") == 1
    assert "Python" not in plan


def test_staging_matches_oracle(spark, sf_dir):
    obs = read_observations(spark, sf_dir)
    check(staging.stage_products(obs), staging.STAGE_PRODUCTS_SQL, sf_dir)
    check(staging.observation_time(obs), staging.OBSERVATION_TIME_SQL, sf_dir)
