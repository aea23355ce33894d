import datetime as dt
import os
import time

import pyarrow as pa

from pricelens.functions.html_cards import parse_cards
from pricelens.operators import listings
from pricelens.plans import jobs
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.sources import tables
from pricelens.streaming import jobs as streams
from tests.oracle import check

FETCHED = dt.datetime(2026, 5, 1, 10, 0, 0, 123456)


def card(asin=None, body="", asin_attr=True):
    a = f' data-asin="{asin}"' if asin_attr else ""
    return f'<div class="s-result-item" data-component-type="s-search-result"{a}><div class="a-section">{body}</div></div>'


def price(whole, frac=None, frac_cls="a-price-fraction"):
    f = f'<span class="{frac_cls}">{frac}</span>' if frac is not None else ""
    return f'<span class="a-price"><span class="a-price-whole">{whole}<span class="a-price-decimal">.</span></span>{f}</span>'


def rating(text):
    return f'<i class="a-icon"><span class="a-icon-alt">{text}</span></i>'


def reviews(text):
    return f'<span class="a-size-base s-underline-text" dir="auto">{text}</span>'


def title_h2(text, cls="a-size-mini"):
    return f'<h2 class="{cls} a-spacing-none"><a class="a-link-normal s-link" href="/dp/x">\n  <span>{text}</span>\n</a></h2>'


# Made-up result page: each card exercises one parsing rule.
PAGE = (
    "<html><body><div id='search'>"
    + card("A1", title_h2("Lamp One") + price("1,299", "99") + rating("4.5 out of 5 stars") + reviews("1,234"))
    + card("A2", '<span class="a-size-medium">Dollar  Lamp</span>' + price("$49", "50", "a-price_fraction"))
    + card("A3", '<span class="a-size-base-plus"> Plain </span>' + '<span class="a-price-whole">49</span>')
    + card("A4", title_h2("No Price") + rating("New") + reviews("(12)"))
    + card("A5", title_h2("Zero") + price("0", "00") + rating("") + reviews("0"))
    + card("A6", title_h2("Soon") + '<span class="a-price-whole">soon</span>')
    + card("A7", '<h2 class="a-size-medium"><span>\n A &amp; B <b>x</b>\n</span></h2>')
    + card("A8", '<a class="a-link-normal" aria-label="Label Title" href="/dp/A8"><img src="i.jpg"></a>')
    + card("A9", '<a class="a-link-normal" href="/dp/A9">Link Text</a>' + title_h2("N/A"))
    + card(None, title_h2("No Asin"), asin_attr=False)
    + card("", title_h2("Empty Asin"))
    + card("A12", "")
    + '<div class="sponsored"><span class="a-price-whole">5</span></div>'
    + card("A13", title_h2("Footer"))
    + '</div><footer><span class="a-price-whole">77</span><span class="a-price-fraction">00</span></footer></body></html>'
)


def pages_df(spark, pages):
    return spark.createDataFrame(
        [(pid, 7, "lamp", 1, f"https://www.marketplace.example/s?k=lamp&page={pid}", FETCHED, html) for pid, html in pages],
        "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string",
    )


def test_parse_cards_raw_fields():
    cards = parse_cards(PAGE)
    assert len(cards) == 13
    assert cards[0]["price_whole"] == "1,299." and cards[0]["price_fraction"] == "99"
    assert cards[1]["price_fraction"] == "50"
    assert cards[9]["data_asin"] is None and cards[10]["data_asin"] == ""
    assert cards[12]["price_whole"] is None


def test_listing_fields(spark):
    parsed = listings.split_pages(pages_df(spark, [(1, PAGE), (2, PAGE), (3, None), (4, "<html>Sorry, error</html>")]))
    rows = {(r.page_id, r.card_pos): r for r in listings.listing_fields(parsed).collect()}
    p = {pos: rows[(1, pos)] for pos in range(1, 14)}
    assert (p[1].title, p[1].price, p[1].rating, p[1].review_count) == ("Lamp One", 1299.99, 4.5, 1234)
    assert (p[2].title, p[2].price) == ("Dollar  Lamp", 49.5)
    assert (p[3].title, p[3].price) == ("Plain", 49.0)
    assert (p[4].price, p[4].rating, p[4].review_count) == (None, None, None)
    assert (p[5].price, p[5].rating, p[5].review_count) == (None, None, None)
    assert p[6].price is None
    assert p[7].title == "A & B x"
    assert p[8].title == "Label Title"
    assert p[9].title == "Link Text"
    assert p[10].asin == "N/A" and p[11].asin == ""
    assert p[12].title is None
    assert p[13].price is None
    valid = listings.stamp_listings(parsed, "store").collect()
    kept = sorted({(r.card_pos, r.asin) for r in valid})
    assert [pos for pos, _ in kept] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 13]
    assert len(valid) == 22  # the same cards on two pages give two rows each
    assert {r.scraped_at for r in valid} == {FETCHED} and {r.source for r in valid} == {"store"}
    errors = [tuple(r) for r in listings.errors_of(parsed).collect()]
    assert [e[0] for e in errors] == [3] and errors[0][1]


def test_search_term_yield_and_history(spark):
    pages = pages_df(spark, [(1, PAGE), (2, None)])
    terms = spark.createDataFrame([(7, "lamp", None), (8, "desk", 2)], "term_id long, search_term string, max_pages int")
    got = {r.term_id: tuple(r)[2:] for r in listings.search_term_yield(terms, pages, listings.split_pages(pages)).collect()}
    assert got == {7: (2, 1, 13, 11), 8: (0, 0, 0, 0)}
    hist = listings.listing_price_history(listings.stamp_listings(listings.split_pages(pages_df(spark, [(1, PAGE)]))))
    a1 = [r for r in hist.collect() if r.asin == "A1"][0]
    assert (a1.avg_price, a1.prev_price, a1.price_trend) == (1299.99, None, "NO_CHANGE")


def test_search_frontier(spark):
    terms = spark.createDataFrame(
        [(1, " usb  stick", None), (2, "Desk", 0), (3, "lamp", 2)], "term_id long, search_term string, max_pages int"
    )
    rows = sorted(tuple(r) for r in listings.search_frontier(terms).collect())
    assert rows == [
        (1, " usb  stick", 1, "https://www.marketplace.example/s?k=+usb++stick&page=1"),
        (1, " usb  stick", 2, "https://www.marketplace.example/s?k=+usb++stick&page=2"),
        (1, " usb  stick", 3, "https://www.marketplace.example/s?k=+usb++stick&page=3"),
        (3, "lamp", 1, "https://www.marketplace.example/s?k=lamp&page=1"),
        (3, "lamp", 2, "https://www.marketplace.example/s?k=lamp&page=2"),
    ]


def test_search_frontier_oracle(spark, sf_dir):
    check(jobs.search_frontier_job(spark, sf_dir), listings.SEARCH_FRONTIER_SQL, sf_dir)


def test_extraction_on_tables(spark):
    for scale in ("sf0.01", "odd"):
        d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        pages = spark.read.parquet(os.path.join(d, "result_pages.parquet"))
        parsed = listings.split_pages(pages)
        errors = listings.errors_of(parsed)
        assert errors.count() == pages.filter("html IS NULL").count()
        cards = listings.product_cards(parsed)
        assert cards.count() > 0
        dup = cards.groupBy("page_id", "card_pos").count().filter("count > 1").count()
        assert dup == 0


def test_card_inside_a_card():
    inner = card("IN", title_h2("Inner") + price("5", "00"))
    cards = parse_cards(card("OUT", price("9", "50") + inner + rating("4.0 out of 5 stars")) + card("NEXT", title_h2("Next")))
    assert [c["data_asin"] for c in cards] == ["OUT", "IN", "NEXT"]
    assert [c["price_fraction"] for c in cards] == ["50", "00", None]
    assert [(c["title_text"] or "").strip() for c in cards] == ["Inner", "Inner", "Next"]
    assert [c["rating_text"] for c in cards] == ["4.0 out of 5 stars", None, None]


def test_elements_left_open_do_not_slow_a_page_down():
    begin = time.process_time()
    assert len(parse_cards(PAGE + "<p>text" * 40_000)) == len(parse_cards(PAGE))
    assert time.process_time() - begin < 5


def test_listings_feed_the_history(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    html = card("A1", title_h2("Lamp  One") + price("8", "00")) * 2
    pages = spark.createDataFrame(
        [(1, 1, "lamp", 1, "u", FETCHED, html), (2, 1, "lamp", 2, "u", FETCHED.replace(microsecond=120000), html), (3, 1, "lamp", 3, "u", FETCHED, None)],
        "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string",
    )
    pages.write.parquet(os.path.join(folder, "result_pages.parquet"))
    before = [("A1", "Lamp", "Home", 10.0, 20.0, 4.0, 3, "2026-04-30 10:00:00", "store")]
    spark.createDataFrame(before, OBSERVATION_SCHEMA).write.parquet(os.path.join(folder, "price_observations.parquet"))
    got = sorted(tuple(r) for r in jobs.listing_observations_job(spark, folder, root, "shop").collect())
    row = ("A1", "Lamp  One", None, 8.0, None, None, None)
    assert got == [(*row, "2026-05-01 10:00:00.120000", "shop")] * 2 + [(*row, "2026-05-01 10:00:00.123456", "shop")] * 2
    hist = spark.read.parquet(tables.current_refresh(spark, os.path.join(root, "history")))
    assert [(r.price_date.day, r.avg_price, r.price_trend) for r in hist.orderBy("price_date").collect()] == [(30, 10.0, "NO_CHANGE"), (1, 8.0, "PRICE_DROP")]


def test_errors_of_missing_and_broken_pages(spark, tmp_path):
    # Made-up pages: a card, no html, an error page without cards, and markup that the parser gives up on.
    html = ['<div data-component-type="s-search-result" data-asin="X1"><h2 class="a-size-mini">Lamp</h2></div>', None, "<p>Sorry</p>", "<![broken["]
    rows = [(i, 1, "lamp", 1, "u", dt.datetime(2024, 1, 1), text) for i, text in enumerate(html)]
    schema = "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "result_pages.parquet"))
    missing = jobs.extraction_errors_job(spark, str(tmp_path))
    assert [r.page_id for r in missing.collect()] == [1] and all(r.error for r in missing.collect())
    assert "MapInArrow" not in missing._jdf.queryExecution().toString()
    stamped = jobs.extract_listings_job(spark, str(tmp_path), str(tmp_path / "out"), partitions=3)
    assert [(r.page_id, r.asin, r.title) for r in stamped.collect()] == [(0, "X1", "Lamp")]
    assert sorted(r.page_id for r in jobs.extraction_errors_job(spark, str(tmp_path), str(tmp_path / "out")).collect()) == [1, 3]


def test_cards_leave_python_a_few_pages_at_a_time():
    n = 2 * listings.PAGES_AT_ONCE + 1
    ids = list(range(n))
    batch = pa.RecordBatch.from_pydict(
        {"page_id": ids, "term_id": ids, "search_term": ["lamp"] * n, "fetched_at": [FETCHED] * n, "html": [PAGE] * (n - 1) + [None]}
    )
    parts = list(listings._split_pages([batch]))
    assert [p.num_rows for p in parts] == [13 * listings.PAGES_AT_ONCE] * 2 + [1]
    assert sorted(set(i for p in parts for i in p.column(0).to_pylist())) == ids


def test_streamed_pages_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    source, root = str(tmp_path / "pages"), str(tmp_path / "out")
    pages_df(spark, [(i, PAGE) for i in range(40)]).coalesce(1).write.parquet(source)
    assert streams.stream_listing_extraction(spark, source, root).count() == 40 * 11
    assert len(list((tmp_path / "out" / "parsed").glob("*/part-*.parquet"))) > 1
