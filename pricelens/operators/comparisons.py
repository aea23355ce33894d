"""Compare prices fairly: with a product's own past, with other weeks, and with other stores.

Every comparison first rolls the observations up to one row per product and
period, with map-side partial sums, so that a product seen thousands of times a
day costs no more in the shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import money
from pricelens.operators.history import with_observed_day

#: Days before a date whose lowest price a discount is measured against.
DISCOUNT_DAYS = 30


def discount_check(obs: DataFrame, days: int = DISCOUNT_DAYS) -> DataFrame:
    """Each day's discount from list price next to the one from the product's own recent low.

    One row per product id and day that is below its list price and has a price
    within the ``days`` before.  ``claimed_pct`` is the discount from the list
    price, ``real_pct`` that from the lowest daily price of those days; it is
    negative if the product was cheaper then, and NULL if it was free.
    """
    daily = with_observed_day(obs).groupBy("product_id", "price_date").agg(
        *money.exact_mean_parts("price", "price"), F.max("base_price").alias("list_price")
    )
    daily = daily.withColumn("day_price", money.mean_from_units("price_units", "price_count"))
    before = Window.partitionBy("product_id").orderBy(F.unix_date("price_date")).rangeBetween(-days, -1)
    low = daily.withColumn("prior_low", F.min("day_price").over(before)).where("day_price < list_price AND prior_low IS NOT NULL")
    return low.select(
        "product_id", "price_date", "day_price", "list_price", "prior_low",
        ((F.col("list_price") - F.col("day_price")) / F.col("list_price") * 100).alias("claimed_pct"),
        (F.try_divide(F.col("prior_low") - F.col("day_price"), F.col("prior_low")) * 100).alias("real_pct"),
    )


def category_price_index(obs: DataFrame) -> DataFrame:
    """Weekly price index per category over the products that are priced in both weeks compared.

    The index starts at 100 and moves by the geometric mean of the products'
    price changes since the category's last week with prices, so products that
    enter or leave don't move it.  Prices of 0 or less are left out.
    """
    week = F.date_trunc("week", "price_date").cast("date")
    weekly = with_observed_day(obs.where("price > 0")).withColumn("week_start", week)
    weekly = weekly.groupBy("category", "product_id", "week_start").agg(*money.exact_mean_parts("price", "price"))
    weekly = weekly.withColumn("price", money.mean_from_units("price_units", "price_count"))

    own = Window.partitionBy("category", "product_id").orderBy("week_start")
    change = weekly.select(
        "category", "week_start", F.lag("week_start").over(own).alias("since"), F.ln(F.col("price") / F.lag("price").over(own)).alias("change")
    )
    # Few rows are left: a category's weeks, each with the weeks that its products were last priced in.
    since = change.groupBy("category", "week_start", "since").agg(F.count("change").alias("n"), F.sum("change").alias("sum"))
    weeks = since.groupBy("category", "week_start").agg(F.collect_list(F.struct("since", "n", "sum")).alias("since"))
    order = Window.partitionBy("category").orderBy("week_start")
    weeks = weeks.withColumn("last_week", F.lag("week_start").over(order))
    matched = F.get(F.filter("since", lambda s: s["since"] == F.col("last_week")), F.lit(0))
    moved = weeks.select("category", "week_start", matched.alias("matched"))
    total = F.sum(F.coalesce(F.col("matched.sum") / F.col("matched.n"), F.lit(0.0))).over(order)
    return moved.select(
        "category", "week_start", (F.exp(total) * 100).alias("price_index"), F.coalesce("matched.n", F.lit(0).cast("long")).alias("matched_products")
    )


def comparable_name(name: Column) -> Column:
    """A product name without differences in case and white space."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def listing_price_comparison(stamped: DataFrame, obs: DataFrame) -> DataFrame:
    """Each listed product's price next to the last one known from the tracked stores.

    One row per name and day with a listed price and a store price on that day
    or before.  ``price_gap`` is negative if the listing is cheaper.  Names are
    compared without case and white space; ids, categories and stores are
    pooled, and rows without a price are left out.
    """

    def daily(rows: DataFrame, name: str, listed: bool) -> DataFrame:
        priced = with_observed_day(rows.where("price IS NOT NULL")).withColumn("product_name", comparable_name(F.col(name)))
        sums = priced.groupBy("product_name", "price_date").agg(*money.exact_mean_parts("price", "price"))
        return sums.select("product_name", "price_date", F.lit(listed).alias("listed"), money.mean_from_units("price_units", "price_count").alias("price"))

    both = daily(stamped, "title", True).unionAll(daily(obs, "product_name", False))
    until = Window.partitionBy("product_name").orderBy("price_date", "listed")  # a store price of the same day counts
    store = F.last(F.when(~F.col("listed"), F.struct("price_date", "price")), ignorenulls=True).over(until)
    return both.withColumn("store", store).where("listed AND store IS NOT NULL AND product_name IS NOT NULL").select(
        "product_name", "price_date", F.col("price").alias("listing_price"), F.col("store.price_date").alias("store_date"),
        F.col("store.price").alias("store_price"), (F.col("price") - F.col("store.price")).alias("price_gap"),
    )


# Reference SQL (DuckDB) for the comparisons; exact means in fixed point.
DISCOUNT_CHECK_SQL = """
WITH daily AS (
    SELECT product_id, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS price_date, max(base_price) AS list_price,
           CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE) / (CAST(count(price) AS DOUBLE) * 10000.0) AS day_price
    FROM price_observations GROUP BY ALL
), lows AS (
    SELECT *, min(day_price) OVER (PARTITION BY product_id ORDER BY price_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_low
    FROM daily
)
SELECT product_id, price_date, day_price, list_price, prior_low,
       (list_price - day_price) / list_price * 100 AS claimed_pct,
       CASE WHEN prior_low <> 0 THEN (prior_low - day_price) / prior_low * 100 END AS real_pct
FROM lows WHERE day_price < list_price AND prior_low IS NOT NULL
"""

CATEGORY_PRICE_INDEX_SQL = """
WITH weekly AS (
    SELECT category, product_id, CAST(date_trunc('week', CAST(scraped_at AS TIMESTAMP)) AS DATE) AS week_start,
           CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE) / (CAST(count(price) AS DOUBLE) * 10000.0) AS price
    FROM price_observations WHERE price > 0 GROUP BY ALL
), weeks AS (
    SELECT category, week_start, lag(week_start) OVER (PARTITION BY category ORDER BY week_start) AS last_week
    FROM (SELECT DISTINCT category, week_start FROM weekly)
), changes AS (
    SELECT w.category, w.week_start, count(b.price) AS n, coalesce(avg(ln(a.price / b.price)), 0) AS change
    FROM weeks w JOIN weekly a ON a.category IS NOT DISTINCT FROM w.category AND a.week_start = w.week_start
    LEFT JOIN weekly b ON b.category IS NOT DISTINCT FROM w.category AND b.week_start = w.last_week AND b.product_id = a.product_id
    GROUP BY ALL
)
SELECT category, week_start, 100 * exp(sum(change) OVER (PARTITION BY category ORDER BY week_start)) AS price_index,
       CAST(n AS BIGINT) AS matched_products
FROM changes
"""
