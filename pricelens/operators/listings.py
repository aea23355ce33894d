"""Listing extraction from stored search result pages.

Pages are split into cards by ``mapInArrow`` (the only Python step); every
field is then parsed with native column expressions, so the extraction is a
narrow, shuffle-free map over the pages table.  A page whose HTML is missing
or cannot be processed becomes an error row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.history import aggregate_state, history_from_state, with_means

DEFAULT_BASE_URL = "https://www.marketplace.example/s"
DEFAULT_MAX_PAGES = 3
DEFAULT_SOURCE = "marketplace"

# Text that marks a missing title or id.
MISSING = "N/A"

# Why a page without html is reported.
NO_HTML = "page has no html"

# Pages whose cards a task holds in Python before it hands them back to Spark.
PAGES_AT_ONCE = 50

# One row per card, or one error row per failing page.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("term_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("data_asin", T.StringType()),
        T.StructField("price_whole", T.StringType()),
        T.StructField("price_fraction", T.StringType()),
        T.StructField("rating_text", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("title_text", T.StringType()),
        T.StructField("link_label", T.StringType()),
        T.StructField("link_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CARD_COLUMNS = ["page_id", "card_pos", "data_asin", "price_whole", "price_fraction", "rating_text", "review_text"]
LISTING_COLUMNS = [
    "page_id", "card_pos", "asin", "title", "price", "rating", "review_count", "search_term", "scraped_at", "source",
]


def _split_pages(batches):
    import pyarrow as pa

    from pricelens.functions.html_cards import FIELDS, parse_cards

    names = [f.name for f in PARSED_SCHEMA.fields]
    schema = _arrow_schema()

    def rows_of(page):
        base = {c: page[c] for c in ("page_id", "term_id", "search_term", "fetched_at")}
        if page["html"] is None:
            return [{**base, "error": NO_HTML}]
        try:
            cards = parse_cards(page["html"])
        except Exception as exc:
            return [{**base, "error": f"page could not be parsed: {type(exc).__name__}: {exc}"}]
        return [{**base, "card_pos": pos, **{f: card.get(f) for f in FIELDS}} for pos, card in enumerate(cards, start=1)]

    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = [row for page in batch.slice(start, PAGES_AT_ONCE).to_pylist() for row in rows_of(page)]
            yield pa.RecordBatch.from_pydict({n: [row.get(n) for row in rows] for n in names}, schema=schema)


def _arrow_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("page_id", pa.int64()), ("term_id", pa.int64()), ("search_term", pa.string()),
            ("fetched_at", pa.timestamp("us")), ("card_pos", pa.int32()),
        ]
        + [(f.name, pa.string()) for f in PARSED_SCHEMA.fields[5:]]
    )


def split_pages(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per card with raw field texts, plus one error row per failing page.

    Pages are parsed where they are read.  ``partitions`` deals them out anew
    first, which pays off only for a few large files that Spark can't split.
    """
    cols = ["page_id", "term_id", "search_term", "fetched_at", "html"]
    src = pages.select(*[F.col(c) if c in pages.columns else F.lit(None).cast("long").alias(c) for c in cols])
    if partitions:
        src = src.repartition(partitions, "page_id")
    return src.mapInArrow(_split_pages, PARSED_SCHEMA)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _nonblank(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def cards_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


def errors_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNotNull()).select("page_id", "error")


def pages_without_html(pages: DataFrame) -> DataFrame:
    """The error rows of the pages that have nothing to parse."""
    return pages.filter(F.col("html").isNull()).select("page_id", F.lit(NO_HTML).alias("error"))


def product_cards(parsed: DataFrame) -> DataFrame:
    """Cards with their raw field texts."""
    return cards_of(parsed).select(*CARD_COLUMNS)


def title_of() -> Column:
    primary = _strip(F.col("title_text"))
    usable = primary.isNotNull() & (primary != "") & (primary != MISSING)
    label = _nonblank(_strip(F.col("link_label")))
    fallback = F.coalesce(label, _strip(F.col("link_text")))
    return F.when(usable, primary).otherwise(F.coalesce(fallback, primary))


def asin_of() -> Column:
    return F.coalesce(F.col("data_asin"), F.lit(MISSING))


def price_of() -> Column:
    whole = _strip(F.translate(F.col("price_whole"), ",$", ""))
    whole = F.regexp_replace(whole, r"\.$", "")
    frac = _strip(F.col("price_fraction"))
    text = F.when(frac.isNotNull() & (frac != ""), F.concat(whole, F.lit("."), frac)).otherwise(whole)
    value = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))
    return F.nullif(value, F.lit(0.0))


def rating_of() -> Column:
    token = F.regexp_extract(F.coalesce(F.col("rating_text"), F.lit("")), r"(?U)^\s*(\S+)", 1)
    value = F.when(token.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), token.try_cast("double"))
    return F.nullif(value, F.lit(0.0))


def review_count_of() -> Column:
    text = _strip(F.replace(F.col("review_text"), F.lit(","), F.lit("")))
    value = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    return F.nullif(value, F.lit(0).cast("long"))


def listing_fields(parsed: DataFrame) -> DataFrame:
    """Cards with parsed asin, title, price, rating and review count."""
    return cards_of(parsed).select(
        "page_id", "card_pos", "term_id", "search_term", "fetched_at",
        asin_of().alias("asin"),
        title_of().alias("title"),
        price_of().alias("price"),
        rating_of().alias("rating"),
        review_count_of().alias("review_count"),
    )


def is_valid() -> Column:
    t = F.col("title")
    return t.isNotNull() & (t != "") & (t != MISSING) & (F.col("asin") != MISSING)


def valid_listings(parsed: DataFrame) -> DataFrame:
    """Cards with a usable title and an id attribute; duplicates across pages stay."""
    return listing_fields(parsed).filter(is_valid())


def stamp_listings(parsed: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Valid cards in the listing schema with search term, capture time and store."""
    return valid_listings(parsed).select(
        "page_id", "card_pos", "asin", "title", "price", "rating", "review_count", "search_term",
        F.col("fetched_at").alias("scraped_at"),
        F.lit(source).alias("source"),
    )


def listing_observations(stamped: DataFrame) -> DataFrame:
    """Stamped listings as raw observations: the store's id is the product id.

    Listings have no category or list price, so both are NULL.
    """
    time = F.col("scraped_at").cast("timestamp_ntz").cast("string")  # drops zeros at the end of the fraction
    return stamped.select(
        F.col("asin").alias("product_id"), F.col("title").alias("product_name"), F.lit(None).cast("string").alias("category"),
        "price", F.lit(None).cast("double").alias("base_price"), "rating", F.col("review_count").cast("long").alias("review_count"),
        F.concat(F.substring(time, 1, 19), F.lit("."), F.rpad(F.substring(time, 21, 6), 6, "0")).alias("scraped_at"), "source",
    )


def search_frontier(terms: DataFrame, base_url: str = DEFAULT_BASE_URL, default_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """One fetch address per term and result page 1 .. max_pages (NULL means the default)."""
    n = F.coalesce(F.col("max_pages"), F.lit(default_pages))
    pages = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    expanded = terms.select("term_id", "search_term", F.explode(pages).alias("page_no"))
    url = F.concat(
        F.lit(base_url + "?k="),
        F.replace(F.col("search_term"), F.lit(" "), F.lit("+")),
        F.lit("&page="),
        F.col("page_no").cast("string"),
    )
    return expanded.select("term_id", "search_term", F.col("page_no").cast("int"), url.alias("url"))


def crawl_backlog(terms: DataFrame, pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The result pages still to be fetched, with the number of fetches that failed.

    A stored page with html counts as fetched, whatever it holds and however
    other fetches of it went.  Pages beyond a term's last one play no part.
    """
    tried = pages.groupBy("term_id", "page_no").agg(F.count(F.lit(1)).alias("fetches"), F.count("html").alias("stored"))
    wanted = search_frontier(terms, base_url).join(tried, ["term_id", "page_no"], "left").where("stored IS NULL OR stored = 0")
    return wanted.select("term_id", "search_term", "page_no", "url", F.coalesce("fetches", F.lit(0).cast("long")).alias("failed_fetches"))


def search_term_yield(terms: DataFrame, pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per term: pages fetched, failed pages, cards found and listings kept."""
    per_page_cards = listing_fields(parsed).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(is_valid()).cast("long").alias("listings")
    )
    per_page = pages.select("page_id", "term_id", F.col("html").isNull().alias("failed")).join(
        per_page_cards, on="page_id", how="left"
    )
    per_term = per_page.groupBy("term_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").cast("long").alias("failed_pages"),
        F.coalesce(F.sum("cards"), F.lit(0)).cast("long").alias("cards"),
        F.coalesce(F.sum("listings"), F.lit(0)).cast("long").alias("listings"),
    )
    out = terms.select("term_id", "search_term").join(per_term, on="term_id", how="left")
    return out.select(
        "term_id",
        "search_term",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pages", "failed_pages", "cards", "listings")],
    )


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Daily price history per store product id, with previous price, change and trend."""
    day = listings.withColumn("price_date", F.to_date("scraped_at")).withColumn("rating", F.lit(None).cast("double"))
    state = with_means(aggregate_state(day, ["asin", "price_date"]))
    w = Window.partitionBy("asin").orderBy("price_date")
    hist = history_from_state(state, w)
    return hist.select(
        "asin", "price_date", "avg_price", "min_price", "max_price", "prev_price", "price_change", "price_trend"
    )


# Reference SQL (DuckDB) for the fetch frontier.
SEARCH_FRONTIER_SQL = """
SELECT term_id, search_term, CAST(page_no AS INTEGER) AS page_no,
       'https://www.marketplace.example/s?k=' || replace(search_term, ' ', '+') || '&page=' || CAST(page_no AS VARCHAR) AS url
FROM (SELECT term_id, search_term, unnest(generate_series(1, coalesce(max_pages, 3))) AS page_no
      FROM search_terms WHERE coalesce(max_pages, 3) >= 1)
"""

# Reference SQL (DuckDB) for the pages still to be fetched.
CRAWL_BACKLOG_SQL = f"""
SELECT f.term_id, f.search_term, f.page_no, f.url, CAST(count(p.page_id) AS BIGINT) AS failed_fetches
FROM ({SEARCH_FRONTIER_SQL}) f LEFT JOIN result_pages p ON p.term_id = f.term_id AND p.page_no = f.page_no
GROUP BY ALL HAVING count(p.html) = 0
"""
