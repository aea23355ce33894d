"""What buyers and sellers ask of the tracked prices beyond the daily history.

Each question first reduces the observations to one row per product and period,
so that the windows that follow sort few rows however often a product was seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import money, time
from pricelens.operators.comparisons import comparable_name
from pricelens.operators.history import trend_label, with_observed_day

#: Days up to the latest observation whose prices count as current.
CURRENT_DAYS = 7


def comparable_category(category: Column) -> Column:
    """A category in lower case without outer white space."""
    return F.lower(F.regexp_replace(category, r"(?U)^\s+|\s+$", ""))


def product_versions(obs: DataFrame) -> DataFrame:
    """One row per version of a product's name, category and list price, with the time in which it held.

    An unknown category or list price (NULL, or a price of 0) is taken from the
    last row before that has one, else from the first row after.  Names and
    categories that differ only in case and white space are the same version.
    ``valid_to`` is NULL for the latest version.  Of rows at the same time the
    greatest counts, so repeated rows and their order change nothing.
    """
    described = F.struct("product_name", "category", "base_price")
    rows = obs.groupBy("product_id", time.observed_at("scraped_at").alias("valid_from")).agg(F.max(described).alias("row"))
    own = Window.partitionBy("product_id").orderBy("valid_from")
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def known(value: Column) -> Column:
        return F.coalesce(F.last(value, ignorenulls=True).over(own), F.first(value, ignorenulls=True).over(whole))

    filled = rows.select(
        "product_id", "valid_from", F.col("row.product_name").alias("product_name"), known(F.col("row.category")).alias("category"),
        known(F.when(F.col("row.base_price") != 0, F.col("row.base_price"))).alias("base_price"),
    )
    compared = F.struct(comparable_name(F.col("product_name")).alias("name"), comparable_name(F.col("category")).alias("category"), "base_price")
    before = F.lag("compared").over(own)
    starts = filled.withColumn("compared", compared).withColumn("new", before.isNull() | ~F.col("compared").eqNullSafe(before)).where("new")
    return starts.select("product_id", "product_name", "category", "base_price", "valid_from", F.lead("valid_from").over(own).alias("valid_to"))


def best_value_products(obs: DataFrame, days: int = CURRENT_DAYS) -> DataFrame:
    """Per category, the products that no other one beats on both mean price and mean rating.

    Only the last ``days`` days of the table count.  A product is beaten by one
    that costs no more, is rated no lower and is better in one of the two, so
    products equal in both stay together.  Prices of 0 or less are left out, and
    so are products without a price or a rating.
    """
    dated = with_observed_day(obs)
    latest = dated.agg(F.max("price_date")).scalar()
    current = dated.where((F.col("price_date") > F.date_sub(latest, days)) & F.col("category").isNotNull())
    products = current.groupBy(comparable_category(F.col("category")).alias("category"), "product_id").agg(
        money.exact_mean(F.when(F.col("price") > 0, F.col("price"))).alias("price"), money.exact_mean("rating").alias("rating")
    ).where("price IS NOT NULL AND rating IS NOT NULL")
    # Only the best rating at each price can stay, and only if nothing cheaper is rated as well.
    cheaper = Window.partitionBy("category").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    best = products.groupBy("category", "price").agg(F.max("rating").alias("rating")).withColumn("cheaper", F.max("rating").over(cheaper))
    return products.join(best.where("cheaper IS NULL OR rating > cheaper"), ["category", "price", "rating"], "left_semi").select(*products.columns)


def price_drop_response(obs: DataFrame) -> DataFrame:
    """Per category and price trend, how many reviews a day products gain until they are next observed.

    Prices are compared per product, store and day with the observed day before.
    Days without a price or a review count are passed over, and a product's last
    day doesn't count, as its gain isn't known yet.
    """
    key = ["category", "product_id", "source"]
    dated = with_observed_day(obs.where("category IS NOT NULL")).withColumn("category", comparable_category(F.col("category")))
    daily = dated.groupBy(*key, "price_date").agg(money.exact_mean("price").alias("price"), F.max("review_count").alias("reviews"))
    series = Window.partitionBy(*key).orderBy("price_date")
    before = F.lag("price").over(series)
    periods = daily.where("price IS NOT NULL AND reviews IS NOT NULL").select(
        "category", trend_label(F.signum(F.col("price") - before), before).alias("price_trend"),
        (F.lead("reviews").over(series) - F.col("reviews")).alias("gain"),
        F.date_diff(F.lead("price_date").over(series), "price_date").alias("days"),
    )
    return periods.where("days IS NOT NULL").groupBy("category", "price_trend").agg(
        F.count(F.lit(1)).alias("periods"), (F.sum("gain") / F.sum("days")).alias("reviews_per_day")
    )


def enrich_listings(stamped: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Listings with the category and list price of the catalogue product of the same name, and their discount.

    Names are compared without case and white space.  Where several entries
    match, a value is taken only if all of them agree on it, so every listing
    stays one row.
    """

    def agreed(c: str) -> Column:
        return F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c)).alias(c)

    entries = catalogue.groupBy(comparable_name(F.col("product_name")).alias("name")).agg(agreed("category"), agreed("base_price"))
    listed = stamped.select("page_id", "card_pos", "asin", "title", "price", comparable_name(F.col("title")).alias("name"))
    return listed.join(entries, "name", "left").drop("name").withColumn("discount_pct", money.discount_pct("price", "base_price"))


def search_rank_history(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Where each product ranks in a search's results, day by day, and where it ranked in the list before.

    A day's list is made of result pages 1, 2, 3 and so on up to the first one
    without cards; of several fetches of a page the latest with cards counts.
    A product that is listed repeatedly has its first place.
    """
    search = comparable_name(F.col("search_term")).alias("search_term")
    fetched = pages.where("page_no >= 1").select("page_id", "page_no", "fetched_at", search, F.to_date("fetched_at").alias("list_date"))
    sizes = cards.groupBy("page_id").agg(F.max("card_pos").alias("size"))
    latest = fetched.join(sizes, "page_id").groupBy("search_term", "list_date", "page_no").agg(
        F.max(F.struct("fetched_at", "page_id", "size")).alias("page")
    )
    in_list = Window.partitionBy("search_term", "list_date").orderBy("page_no")
    before = F.coalesce(F.sum("page.size").over(in_list.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lists = latest.select("search_term", "list_date", "page_no", "page.page_id", before.alias("before"), F.row_number().over(in_list).alias("nth"))
    lists = lists.where("nth = page_no")

    days = lists.where("page_no = 1").select(
        "search_term", "list_date", F.lag("list_date").over(Window.partitionBy("search_term").orderBy("list_date")).alias("last_list")
    )
    ranks = cards.where("data_asin != ''").join(lists, "page_id").groupBy(lists["search_term"], "list_date", F.col("data_asin").alias("asin")).agg(
        F.min(F.col("before") + F.col("card_pos")).cast("long").alias("search_rank")
    )
    own = Window.partitionBy("search_term", "asin").orderBy("list_date")
    previous = F.when(F.lag("list_date").over(own) == F.col("last_list"), F.lag("search_rank").over(own))
    return ranks.join(days, ["search_term", "list_date"]).select("search_term", "list_date", "asin", "search_rank", previous.alias("previous_rank"))


# Reference SQL (DuckDB); exact means in fixed point.
PRODUCT_VERSIONS_SQL = r"""
WITH counted AS (
    SELECT product_id, CAST(scraped_at AS TIMESTAMP) AS valid_from, product_name, category, nullif(base_price, 0) AS base_price
    FROM price_observations
    QUALIFY row_number() OVER (PARTITION BY product_id, CAST(scraped_at AS TIMESTAMP)
        ORDER BY product_name DESC, category DESC NULLS LAST, price_observations.base_price DESC NULLS LAST) = 1
), filled AS (
    SELECT product_id, valid_from, product_name,
           coalesce(last_value(category IGNORE NULLS) OVER past, first_value(category IGNORE NULLS) OVER future) AS category,
           coalesce(last_value(base_price IGNORE NULLS) OVER past, first_value(base_price IGNORE NULLS) OVER future) AS base_price
    FROM counted
    WINDOW past AS (PARTITION BY product_id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           future AS (PARTITION BY product_id ORDER BY valid_from ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), compared AS (
    SELECT *, concat_ws('|', trim(regexp_replace(lower(product_name), '\s+', ' ', 'g')),
                        coalesce(trim(regexp_replace(lower(category), '\s+', ' ', 'g')), '<none>'), coalesce(CAST(base_price AS VARCHAR), '<none>')) AS version
    FROM filled
), starts AS (
    SELECT * FROM compared QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, product_name, category, base_price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM starts
"""

BEST_VALUE_PRODUCTS_SQL = """
WITH dated AS (SELECT *, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS day FROM price_observations),
products AS (
    SELECT lower(trim(category)) AS category, product_id,
           CAST(sum(CAST(round(price * 10000) AS BIGINT)) FILTER (price > 0) AS DOUBLE) / (count(*) FILTER (price > 0) * 10000.0::DOUBLE) AS price,
           CAST(sum(CAST(round(rating * 10000) AS BIGINT)) AS DOUBLE) / (count(rating) * 10000.0::DOUBLE) AS rating
    FROM dated WHERE category IS NOT NULL AND day > (SELECT max(day) FROM dated) - 7
    GROUP BY ALL HAVING count(*) FILTER (price > 0) > 0 AND count(rating) > 0
)
SELECT * FROM products a WHERE NOT EXISTS (
    SELECT 1 FROM products b
    WHERE b.category = a.category AND b.price <= a.price AND b.rating >= a.rating AND (b.price < a.price OR b.rating > a.rating)
)
"""

PRICE_DROP_RESPONSE_SQL = """
WITH daily AS (
    SELECT lower(trim(category)) AS category, product_id, source, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS day,
           CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE) / (count(price) * 10000.0::DOUBLE) AS price, max(review_count) AS reviews
    FROM price_observations WHERE category IS NOT NULL GROUP BY ALL HAVING count(price) > 0 AND count(review_count) > 0
), periods AS (
    SELECT category, price - lag(price) OVER series AS change, lead(reviews) OVER series - reviews AS gain, lead(day) OVER series - day AS days
    FROM daily WINDOW series AS (PARTITION BY category, product_id, source ORDER BY day)
)
SELECT category, CASE WHEN change < 0 THEN 'PRICE_DROP' WHEN change > 0 THEN 'PRICE_INCREASE' ELSE 'NO_CHANGE' END AS price_trend,
       count(*) AS periods, CAST(sum(gain) AS DOUBLE) / CAST(sum(days) AS DOUBLE) AS reviews_per_day
FROM periods WHERE days IS NOT NULL GROUP BY ALL
"""
