"""Product versions, best-value products, reactions to price drops, enriched listings and search ranks."""

import datetime as dt

import pytest

from pricelens.operators import insights
from pricelens.plans import jobs
from pricelens.schemas import OBSERVATION_SCHEMA
from tests.oracle import check

SQL = {
    jobs.product_versions_job: insights.PRODUCT_VERSIONS_SQL,
    jobs.best_value_products_job: insights.BEST_VALUE_PRODUCTS_SQL,
    jobs.price_drop_response_job: insights.PRICE_DROP_RESPONSE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_jobs_match_sql(spark, small_dir, job, scale):
    folder = small_dir.replace("sf0.001", scale)
    check(job(spark, folder), SQL[job], folder)


def _frame(spark, rows):
    """Made-up observations from (product, day, name, category, price, base_price, rating, reviews)."""
    return spark.createDataFrame([(p, n, c, price, base, rating, reviews, f"{day} 10:00:00", "shop") for p, day, n, c, price, base, rating, reviews in rows], OBSERVATION_SCHEMA)


def test_versions_start_only_where_something_really_changes(spark):
    rows = [
        ("A", "2024-01-01", "Lamp", None, 1.0, 0.0, None, None), ("A", "2024-01-02", " LAMP ", "Home", 1.0, 20.0, None, None),
        ("A", "2024-01-03", "Lamp", None, 1.0, None, None, None), ("A", "2024-01-04", "Lamp", "Home", 1.0, 25.0, None, None),
        ("A", "2024-01-05", "Lamp", "home", 1.0, 20.0, None, None), ("A", "2024-01-05", "Lamp", "home", 1.0, 20.0, None, None),
    ]
    found = [(r.product_name, r.category, r.base_price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in insights.product_versions(_frame(spark, rows)).orderBy("valid_from").collect()]
    assert found == [("Lamp", "Home", 20.0, 1, 4), ("Lamp", "Home", 25.0, 4, 5), ("Lamp", "home", 20.0, 5, None)]


def test_products_equal_in_price_and_rating_stay_together(spark):
    rows = [
        (p, "2024-01-10", "x", " Home", price, 1.0, rating, 1)
        for p, price, rating in [("A", 5.0, 4.0), ("B", 5.0, 4.0), ("C", 5.0, 3.0), ("D", 6.0, 4.0), ("E", 9.0, 5.0), ("F", 0.0, 5.0), ("G", 1.0, None)]
    ] + [("H", "2024-01-03", "x", "Home", 1.0, 1.0, 5.0, 1)]
    assert sorted(r.product_id for r in insights.best_value_products(_frame(spark, rows)).collect()) == ["A", "B", "E"]
    assert sorted(r.product_id for r in insights.best_value_products(_frame(spark, rows), days=8).collect()) == ["H"]


def test_reviews_gained_after_a_drop(spark):
    rows = [("A", f"2024-01-{day:02}", "x", "Home", price, 1.0, 4.0, reviews) for day, price, reviews in [(1, 5.0, 10), (2, 4.0, 11), (6, 4.0, 31), (7, None, 90), (8, 6.0, 33)]]
    found = {r.price_trend: (r.periods, r.reviews_per_day) for r in insights.price_drop_response(_frame(spark, rows)).collect()}
    assert found == {"NO_CHANGE": (2, 1.0), "PRICE_DROP": (1, 5.0)}


def test_listings_take_what_all_catalogue_entries_agree_on(spark):
    listed = spark.createDataFrame([(1, i, "a", title, 15.0) for i, title in enumerate(["Desk  lamp", "Chair", "Sofa", "Sofa"])], "page_id long, card_pos int, asin string, title string, price double")
    catalogue = spark.createDataFrame([("desk lamp ", "Home", 20.0), ("DESK LAMP", "Home", 30.0), ("Sofa", "Home", 20.0), ("Sofa", None, 20.0)], "product_name string, category string, base_price double")
    found = [tuple(r)[4:] for r in insights.enrich_listings(listed, catalogue).orderBy("card_pos").collect()]
    assert found == [(15.0, "Home", None, None), (15.0, None, None, None), (15.0, None, 20.0, 25.0), (15.0, None, 20.0, 25.0)]


def test_enriched_listings_keep_every_listing(spark, small_dir):
    found = jobs.enrich_listings_job(spark, small_dir, partitions=8)
    assert found.count() == jobs.stamp_listings_job(spark, small_dir, partitions=8).count() > 0
    assert found.columns == ["page_id", "card_pos", "asin", "title", "price", "category", "base_price", "discount_pct"]


def test_ranks_run_through_the_pages_of_a_day(spark):
    # Made-up fetches: page 1 is fetched twice on the first day, page 3 follows a gap, the third day has no page 1.
    fetches = [(1, 1, 1, 8), (2, 1, 1, 9), (3, 2, 1, 8), (4, 1, 2, 8), (5, 3, 2, 8), (6, 2, 3, 8), (7, 1, 4, 8)]
    pages = spark.createDataFrame([(i, no, f" Desk  LAMP{' ' * (i % 2)}", dt.datetime(2024, 1, day, hour)) for i, no, day, hour in fetches], "page_id long, page_no int, search_term string, fetched_at timestamp_ntz")
    listed = {1: ["X"], 2: ["A", None, "B"], 3: ["A", "C"], 4: ["C", ""], 5: ["D"], 6: ["E"], 7: ["C", "A"]}
    cards = spark.createDataFrame([(page, i, asin) for page, asins in listed.items() for i, asin in enumerate(asins, 1)], "page_id long, card_pos int, data_asin string")
    found = sorted((r.list_date.day, r.asin, r.search_rank, r.previous_rank) for r in insights.search_rank_history(pages, cards).where("search_term = 'desk lamp'").collect())
    assert found == [(1, "A", 1, None), (1, "B", 3, None), (1, "C", 5, None), (2, "C", 1, 5), (4, "A", 2, None), (4, "C", 1, 1)]


def test_ranks_of_stored_pages(spark, small_dir):
    found = jobs.search_rank_history_job(spark, small_dir, partitions=8)
    assert found.count() == found.select("search_term", "list_date", "asin").distinct().count() > 0
    assert found.where("search_rank < 1").count() == 0
