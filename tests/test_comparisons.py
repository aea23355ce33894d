"""Price comparisons, the crawl backlog, withdrawn deliveries and the whole refresh."""

import datetime as dt
import os
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pricelens.operators import comparisons, history, listings
from pricelens.plans import incremental, jobs
from pricelens.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from pricelens.sources import tables
from tests.oracle import check

SQL = {
    jobs.discount_check_job: comparisons.DISCOUNT_CHECK_SQL,
    jobs.category_price_index_job: comparisons.CATEGORY_PRICE_INDEX_SQL,
    jobs.crawl_backlog_job: listings.CRAWL_BACKLOG_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, small_dir, job, scale):
    folder = small_dir.replace("sf0.001", scale)
    check(job(spark, folder), SQL[job], folder)


def _row(product, price, day, base=20.0, source="shop", name="Lamp", category="Home"):
    return (product, name, category, price, base, 4.0, 3, f"{day} 10:00:00", source)


def _frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_discounts_against_the_last_thirty_days(spark):
    # Made-up prices: the low of January 1st counts until January 31st.
    rows = [_row("A", 10.0, "2024-01-01"), _row("A", 16.0, "2024-01-20"), _row("A", 15.0, "2024-01-31"), _row("A", 12.0, "2024-02-01"), _row("A", 25.0, "2024-02-02")]
    found = {r.price_date.isoformat(): (r.prior_low, r.claimed_pct, r.real_pct) for r in comparisons.discount_check(_frame(spark, rows)).collect()}
    assert found == {"2024-01-20": (10.0, 20.0, -60.0), "2024-01-31": (10.0, 25.0, -50.0), "2024-02-01": (15.0, 40.0, 20.0)}


def test_index_ignores_products_that_come_and_go(spark):
    rows = [_row("A", 10.0, "2024-01-01"), _row("A", 20.0, "2024-01-09"), _row("B", 500.0, "2024-01-10"), _row("A", 10.0, "2024-01-25"), _row("B", 500.0, "2024-01-25"), _row("C", 1.0, "2024-02-01")]
    found = [(r.week_start.day, round(r.price_index, 9), r.matched_products) for r in comparisons.category_price_index(_frame(spark, rows)).orderBy("week_start").collect()]
    assert found == [(1, 100.0, 0), (8, 200.0, 1), (22, round(200 * 0.5**0.5, 9), 2), (29, round(200 * 0.5**0.5, 9), 0)]


def _name(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


def _mean(values):
    return float(Fraction(sum(round(v * 10000) for v in values), 10000 * len(values)))


def test_listings_against_the_last_store_price(spark, small_dir):
    stamped = listings.stamp_listings(listings.split_pages(tables.read_table(spark, small_dir, "result_pages"), 8)).cache()
    # Some store rows take their name and a nearby day from a listing, so that there is much to compare.
    rows = [(r.title, r.scraped_at, r.price) for r in stamped.select("title", "scraped_at", "price").collect()]
    store = [_row("S", 5.0 + i % 7, (time - dt.timedelta(days=i % 4 - 1)).date(), name=f" {title.upper()}  ") for i, (title, time, _) in enumerate(rows) if i % 3 == 0]
    listed, sold = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for title, time, price in rows:
        if price is not None:
            listed[_name(title), time.date()].append(price)
    for row in store:
        sold[_name(row[1])][dt.date.fromisoformat(row[7][:10])].append(row[3])
    expected = []
    for (name, day), prices in listed.items():
        days = [d for d in sold[name] if d <= day]
        if days:
            a, b = _mean(prices), _mean(sold[name][max(days)])
            expected.append((name, day, a, max(days), b, a - b))
    found = comparisons.listing_price_comparison(stamped, _frame(spark, store)).collect()
    assert len(expected) > 50 and sorted(map(tuple, found)) == sorted(expected)


def test_a_withdrawn_delivery_leaves_no_trace(spark, small_dir, tmp_path):
    obs = tables.read_observations(spark, small_dir)
    source = obs.groupBy("source").count().orderBy(F.desc("count")).first().source
    raw, models = ("wd_raw", str(tmp_path / "raw")), ("wd_history", str(tmp_path / "history"))
    tables.replace_table(obs, *raw)
    tables.replace_table(history.price_history(obs), *models)
    kept = obs.where(~((F.col("source") == source) & F.to_date("scraped_at").between("2026-04-01", "2026-04-20")))
    assert kept.count() < obs.count()
    for _ in range(2):
        stored = incremental.withdraw_observations(spark, raw, models, source, "2026-04-01", "2026-04-20")
        assert _same(stored, history.price_history(kept)) and _same(spark.table("wd_raw"), kept)
    refreshes = len(os.listdir(tmp_path / "raw"))
    incremental.withdraw_observations(spark, raw, models, "no such store", "2026-04-01", "2026-04-20")
    assert refreshes == len(os.listdir(tmp_path / "raw")) == 2
    # A run that was stopped before it replaced the raw table is made good by the next one.
    tables.replace_table(obs, *raw)
    assert _same(incremental.withdraw_observations(spark, raw, models, source, "2026-04-01", "2026-04-20"), history.price_history(kept))
    assert _same(spark.table("wd_raw"), kept)
    for name, _ in (raw, models):
        spark.sql(f"DROP TABLE {name}")


def test_refresh_from_exports_and_pages(spark, tmp_path):
    # Made-up export with one bad line, and made-up pages of which one has no html.
    (tmp_path / "exports").mkdir()
    lines = [",".join(OBSERVATION_COLUMNS), "X1,Lamp,Home,12.5,20,4,3,2024-01-01 08:00:00,shop", "X1,Lamp,Home,oops,20,4,3,2024-01-01 08:00:00,shop"]
    (tmp_path / "exports" / "a.csv").write_text("\n".join(lines) + "\n")
    html = '<div data-component-type="s-search-result" data-asin="X1"><h2 class="a-size-mini">Lamp</h2><span class="a-price-whole">10</span></div>'
    schema = "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string"
    pages = [(i, 1, "lamp", 1, "u", dt.datetime(2024, 1, 2), text) for i, text in enumerate([html, None])]
    spark.createDataFrame(pages, schema).write.parquet(str(tmp_path / "result_pages.parquet"))
    for _ in range(2):
        stored = jobs.refresh_price_history_job(spark, str(tmp_path), str(tmp_path / "exports"), str(tmp_path / "out"))
        found = sorted((r.product_id, r.price_date.day, r.avg_price, r.prev_price, r.price_trend) for r in stored.collect())
        assert found == [("X1", 1, 12.5, None, "NO_CHANGE"), ("X1", 2, 10.0, 12.5, "PRICE_DROP")]
        assert spark.table("raw_products").count() == 2
    for name in ("csv_products", "raw_products", "product_price_history"):
        spark.sql(f"DROP TABLE {name}")
