import os

import pytest

from pricelens.operators import analytics, catalog, history, quality, reports
from pricelens.plans import jobs
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.sources.tables import read_observations, read_table
from tests.oracle import check, duck

HISTORY_REPORTS = reports.history_sql(history.PRICE_HISTORY_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.price_drops_job, HISTORY_REPORTS["price_drops"]),
        (jobs.price_drop_count_job, HISTORY_REPORTS["price_drop_count"]),
        (jobs.avg_price_drop_job, HISTORY_REPORTS["avg_price_drop"]),
        (jobs.category_stats_job, HISTORY_REPORTS["category_stats"]),
        (jobs.dashboard_kpis_job, HISTORY_REPORTS["dashboard_kpis"]),
        (jobs.latest_prices_job, HISTORY_REPORTS["latest_prices"]),
        (jobs.daily_trend_summary_job, HISTORY_REPORTS["daily_trend_summary"]),
        (jobs.select_products_job, HISTORY_REPORTS["select_products"]),
        (jobs.product_catalog_job, reports.PRODUCT_CATALOG_SQL),
        (jobs.product_names_job, reports.PRODUCT_NAMES_SQL),
        (jobs.total_products_job, reports.TOTAL_PRODUCTS_SQL),
        (jobs.category_count_job, reports.CATEGORY_COUNT_SQL),
        (jobs.price_range_job, reports.PRICE_RANGE_SQL),
        (jobs.duplicate_observations_job, quality.DUPLICATE_OBSERVATIONS_SQL),
        (jobs.dedupe_observations_job, quality.DEDUPE_OBSERVATIONS_SQL),
        (jobs.id_name_conflicts_job, quality.ID_NAME_CONFLICTS_SQL),
        (jobs.shared_name_ids_job, quality.SHARED_NAME_IDS_SQL),
        (jobs.missing_observation_days_job, quality.MISSING_OBSERVATION_DAYS_SQL),
        (jobs.source_daily_coverage_job, quality.SOURCE_DAILY_COVERAGE_SQL),
        (jobs.category_backfill_job, quality.CATEGORY_BACKFILL_SQL),
        (jobs.weekly_prices_job, analytics.WEEKLY_PRICES_SQL),
        (jobs.filled_daily_prices_job, analytics.FILLED_DAILY_PRICES_SQL),
        (jobs.derive_product_id_job, catalog.DERIVE_PRODUCT_ID_SQL),
        (jobs.product_id_collisions_job, catalog.PRODUCT_ID_COLLISIONS_SQL),
        (jobs.catalog_calendar_job, catalog.CATALOG_CALENDAR_SQL),
        (jobs.unobserved_catalogue_items_job, catalog.UNOBSERVED_CATALOGUE_ITEMS_SQL),
    ]
    + [
        (getattr(jobs, f"{name}_job"), tpl.format(h=history.PRICE_HISTORY_SQL))
        for name, tpl in analytics.ANALYTICS_SQL_TEMPLATES.items()
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, job, sql, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_reports(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check(jobs.top_price_drops_job(spark, tables_dir), HISTORY_REPORTS["top_price_drops"], tables_dir, ordered=True)
    check(jobs.price_series_job(spark, tables_dir), HISTORY_REPORTS["price_series"], tables_dir, ordered=True)
    check(jobs.products_per_category_job(spark, tables_dir), reports.PRODUCTS_PER_CATEGORY_SQL, tables_dir, ordered=True)
    check(jobs.default_products_job(spark, tables_dir), reports.DEFAULT_PRODUCTS_SQL, tables_dir, ordered=True)
    check(jobs.deepest_discounts_job(spark, tables_dir), reports.DEEPEST_DISCOUNTS_SQL, tables_dir, ordered=True)


def test_validate_matches_oracle(spark, sf_dir, tmp_path):
    out = str(tmp_path / "v")
    check(jobs.validate_observations_job(spark, sf_dir, out), quality.VALIDATE_OBSERVATIONS_SQL, sf_dir)
    clean = jobs.read_validated(spark, out, quality.CLEAN)
    quarantined = jobs.read_validated(spark, out, quality.QUARANTINED)
    total = read_observations(spark, sf_dir).count()
    assert clean.count() + quarantined.count() == total
    assert clean.columns == quality.OBSERVATION_COLUMNS
    assert clean.subtract(read_observations(spark, sf_dir)).count() == 0


def test_validate_bad_rows(spark):
    # Made-up rows: a bad time, a negative price, a blank id, three equal copies.
    rows = [
        ("A", "n", "c", 1.0, 1.0, 1.0, 1, "2024-13-01 00:00:00", "s"),
        ("A", "n", "c", -1.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"),
        ("  ", "n", "c", 1.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"),
        ("B", "n", None, None, 1.0, 1.0, 1, "2024-01-01 00:00:00.5", "s"),
        ("B", "n", None, None, 1.0, 1.0, 1, "2024-01-01 00:00:00.5", "s"),
        ("B", "n", None, None, 1.0, 1.0, 1, "2024-01-01 00:00:00.5", "s"),
        ("C", "n", "c", float("nan"), 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"),
    ]
    accepted, quarantined = quality.validate_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    reasons = sorted((r.product_id, r.reason) for r in quarantined.collect())
    assert reasons == [("  ", "bad_value"), ("A", "bad_time"), ("A", "bad_value"), ("B", "repeat"), ("B", "repeat"), ("C", "bad_value")]
    assert [r.product_id for r in accepted.collect()] == ["B"]


@pytest.mark.parametrize("hot", [1, 60])
def test_copies_are_counted_in_as_many_tasks_as_the_rows_ask_for(spark, hot):
    # Made-up rows: 400 different ones, every tenth twice; one of them `hot` times; equal ones written with 0.0 and -0.0.
    rows = [(f"A{i}", "n", None, float(i), 1.0, None, 1, "2024-01-01 00:00:00", "s") for i in range(400)]
    rows += rows[::10] + [("H", "n", "c", float("nan"), 1.0, 1.0, 1, "2024-01-01 00:00:00", "s")] * hot
    rows += [("Z", "n", "c", zero, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s") for zero in (0.0, -0.0)]
    obs = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    counted = quality.count_copies(obs, grouped_rows=20)
    want = {f"A{i}": 2 if i % 10 == 0 else 1 for i in range(400)} | {"H": hot, "Z": 2}
    got = [(r.product_id, r.copies) for r in counted.collect()]
    assert len(got) == len(want) and dict(got) == want
    # 8 shuffle partitions would group 50 rows each.
    assert counted.rdd.getNumPartitions() >= len(rows) // 20
    moved = counted._jdf.queryExecution().executedPlan().toString()
    assert ("Union" in moved) == (hot > 20)


def test_expand_copies_chunks(spark):
    df = spark.createDataFrame([("x", 7), ("y", 0), ("z", 3)], "k string, n long")
    got = sorted(r.k for r in quality.expand_copies(df, "n", chunk=2).collect())
    assert got == ["x"] * 7 + ["z"] * 3


def test_expand_copies_spreads_a_hot_group(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("x", 20000)], "k string, n long")
    out = quality.expand_copies(df, "n", chunk=1000)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 20000
    assert len(sizes) > 1 and max(sizes) < 20000


def test_filled_prices_carry_forward(spark):
    rows = [
        ("A", "n", "c", 10.0, 1.0, 1.0, 1, "2024-01-01 00:00:00", "s"),
        ("A", "n", "c", None, 1.0, 1.0, 1, "2024-01-02 00:00:00", "s"),
        ("A", "n", "c", 12.0, 1.0, 1.0, 1, "2024-01-04 00:00:00", "s"),
        ("B", "n", "c", None, 1.0, 1.0, 1, "2024-01-04 00:00:00", "s"),
    ]
    got = [
        (r.product_id, r.price_date.day, r.price, r.filled)
        for r in analytics.filled_daily_prices(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).orderBy("price_date").collect()
    ]
    assert got == [("A", 1, 10.0, False), ("A", 2, 10.0, True), ("A", 3, 10.0, True), ("A", 4, 12.0, False)]


def test_drop_streaks_ties_and_gaps(spark):
    import datetime as dt

    from pyspark.sql import Row

    def h(pid, day, trend):
        return Row(
            product_id=pid, product_name="n", category="c", price_date=dt.date(2024, 1, day), avg_price=1.0,
            min_price=1.0, max_price=1.0, avg_rating=1.0, prev_price=1.0, price_change=0.0, price_trend=trend,
        )

    rows = [h("A", 1, "NO_CHANGE"), h("A", 2, "PRICE_DROP"), h("A", 5, "PRICE_DROP"), h("A", 6, "PRICE_INCREASE"),
            h("A", 7, "PRICE_DROP"), h("A", 8, "PRICE_DROP"), h("B", 1, "NO_CHANGE")]
    got = {r.product_id: (r.longest_run, r.run_start) for r in analytics.drop_streaks(spark.createDataFrame(rows)).collect()}
    assert got == {"A": (2, dt.date(2024, 1, 2)), "B": (0, None)}


def test_calendar_counts(spark, sf_dir):
    cat = read_table(spark, sf_dir, "product_catalogue").limit(15)
    assert catalog.catalog_calendar(cat).count() == 1350
    assert catalog.catalog_calendar(cat, days=0).count() == 0


def test_product_ids_stable(spark, sf_dir):
    con = duck(sf_dir)
    a = sorted(tuple(r) for r in jobs.derive_product_id_job(spark, sf_dir).collect())
    b = sorted(tuple(r) for r in con.execute(catalog.DERIVE_PRODUCT_ID_SQL).fetchall())
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_spread_matches_oracle(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check(jobs.source_price_spread_job(spark, tables_dir), analytics.SOURCE_PRICE_SPREAD_SQL, tables_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_outliers_brute_force(spark, scale):
    from collections import defaultdict

    obs = read_observations(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    groups = defaultdict(list)
    rows = obs.collect()
    for r in rows:
        if r.price is not None:
            groups[(r.product_id, r.scraped_at[:10])].append(r.price)
    want = 0
    for r in rows:
        if r.price is None or r.price <= 0:
            continue
        values = sorted(groups[(r.product_id, r.scraped_at[:10])])
        med = values[(len(values) - 1) // 2]
        ratio = r.price / med
        want += ratio >= 10 or ratio <= 0.1
    got = quality.price_outliers(obs)
    assert got.count() == want
    assert got.filter("ratio < 10 AND ratio > 0.1").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kpis_of_the_history_match_those_of_the_tables(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check(reports.dashboard_kpis(jobs.price_history_job(spark, tables_dir)), HISTORY_REPORTS["dashboard_kpis"], tables_dir)
