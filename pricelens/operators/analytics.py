"""Per-product analytics over the daily price history.

Windows partition by ``product_id`` over daily rows, so each window partition
holds one product's days (bounded by the length of the window of interest),
never the raw observations of a hot product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import money
from pricelens.operators.history import aggregate_state, history_order, with_observed_day
from pricelens.schemas import DAILY_KEY, PRICE_DROP, PRICE_INCREASE

# Absolute differences of means below this count as equal.
PRICE_EPSILON = 1e-9


def product_summary(hist: DataFrame) -> DataFrame:
    """One line per id: span, observed days, price extremes, drops and increases."""
    trend = F.col("price_trend")
    return hist.groupBy("product_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count_distinct("price_date").alias("history_days"),
        F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"),
        F.count_if(trend == PRICE_DROP).cast("long").alias("drops"),
        F.count_if(trend == PRICE_INCREASE).cast("long").alias("increases"),
    )


def all_time_lows(hist: DataFrame) -> DataFrame:
    """Rows whose mean is strictly below every earlier non-NULL mean of the same id."""
    w = Window.partitionBy("product_id").orderBy(*history_order()).rowsBetween(Window.unboundedPreceding, -1)
    lows = hist.withColumn("previous_low", F.min("avg_price").over(w))
    return lows.filter(
        F.col("avg_price").isNotNull()
        & F.col("previous_low").isNotNull()
        & (F.col("avg_price") < F.col("previous_low"))
    ).select(*DAILY_KEY, "avg_price", "previous_low")


def drop_streaks(hist: DataFrame) -> DataFrame:
    """Each id's longest run of consecutive drop rows and the date the run starts.

    Runs follow the history order; calendar gaps do not break them.  Ties go
    to the earliest run; an id without drops has length 0 and no start.
    """
    w = Window.partitionBy("product_id").orderBy(*history_order())
    is_drop = F.col("price_trend") == F.lit(PRICE_DROP)
    runs = hist.select("product_id", "product_name", "category", "price_date", is_drop.alias("is_drop")).withColumns(
        {
            "pos": F.row_number().over(w),
            "run": F.sum(F.when(~F.col("is_drop"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    per_run = runs.groupBy("product_id", "run").agg(
        F.count_if("is_drop").cast("long").alias("length"),
        F.min(F.when(F.col("is_drop"), F.col("pos"))).alias("start_pos"),
        F.min_by(F.when(F.col("is_drop"), F.col("price_date")), F.when(F.col("is_drop"), F.col("pos"))).alias(
            "start_date"
        ),
    )
    best = per_run.groupBy("product_id").agg(
        F.max_by(
            F.struct("length", "start_date"),
            F.struct(F.col("length"), F.coalesce(-F.col("start_pos"), F.lit(0))),
        ).alias("best")
    )
    return best.select(
        "product_id",
        F.col("best.length").alias("longest_run"),
        F.when(F.col("best.length") > 0, F.col("best.start_date")).alias("run_start"),
    )


def price_volatility(hist: DataFrame) -> DataFrame:
    """Per id over priced days: their number, mean and sample standard deviation."""
    priced = hist.filter(F.col("avg_price").isNotNull())
    agg = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("priced_days"),
        F.avg("avg_price").alias("mean_price"),
        F.stddev_samp("avg_price").alias("_sd"),
        F.min("avg_price").alias("_lo"),
        F.max("avg_price").alias("_hi"),
    )
    sd = (
        F.when(F.col("priced_days") < 2, F.lit(None).cast("double"))
        .when(F.col("_hi") - F.col("_lo") < PRICE_EPSILON, F.lit(0.0))
        .otherwise(F.col("_sd"))
    )
    return agg.select("product_id", "priced_days", "mean_price", sd.alias("price_stddev"))


def category_daily_prices(hist: DataFrame) -> DataFrame:
    """Per category and day: mean of the daily means and the number of products."""
    return hist.groupBy("category", "price_date").agg(
        F.avg("avg_price").alias("avg_price"),
        F.count_distinct("product_id").alias("products"),
    )


def weekly_prices(obs: DataFrame) -> DataFrame:
    """Weekly roll-up per id, weeks starting on Monday, names and categories pooled."""
    with_week = with_observed_day(obs).withColumn("week_start", F.trunc("price_date", "week"))
    return with_week.groupBy("product_id", "week_start").agg(
        F.count(F.lit(1)).alias("observations"),
        money.exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def filled_daily_prices(obs: DataFrame) -> DataFrame:
    """Gap-free daily price per id, carrying the last known day price forward.

    Only days with a price anchor the series; each anchor covers itself and
    the unpriced days up to the next anchor, so the output is generated by a
    per-anchor sequence rather than a join against a calendar.
    """
    state = aggregate_state(with_observed_day(obs), ["product_id", "price_date"])
    priced = state.filter(F.col("price_count") > 0).select(
        "product_id", "price_date", money.mean_from_units("price_units", "price_count").alias("price")
    )
    w = Window.partitionBy("product_id").orderBy("price_date")
    spans = priced.withColumn("next_date", F.lead("price_date").over(w))
    last = F.coalesce(F.date_sub("next_date", 1), F.col("price_date"))
    days = spans.select(
        "product_id", "price", "price_date", F.explode(F.sequence(F.col("price_date"), last)).alias("day")
    )
    return days.select(
        "product_id",
        F.col("day").alias("price_date"),
        "price",
        (F.col("day") != F.col("price_date")).alias("filled"),
    )


# Reference SQL (DuckDB) for the analytics; ``{h}`` is the history query text.
ANALYTICS_SQL_TEMPLATES = {
    "product_summary": """
        SELECT product_id, min(price_date) AS first_date, max(price_date) AS last_date,
               CAST(count(DISTINCT price_date) AS BIGINT) AS history_days,
               min(min_price) AS lowest_price, max(max_price) AS highest_price,
               CAST(count(*) FILTER (WHERE price_trend = 'PRICE_DROP') AS BIGINT) AS drops,
               CAST(count(*) FILTER (WHERE price_trend = 'PRICE_INCREASE') AS BIGINT) AS increases
        FROM ({h}) GROUP BY product_id""",
    "all_time_lows": """
        SELECT product_id, product_name, category, price_date, avg_price, previous_low FROM (
          SELECT *, min(avg_price) OVER (PARTITION BY product_id ORDER BY price_date, product_name, category NULLS LAST
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
          FROM ({h}))
        WHERE avg_price IS NOT NULL AND previous_low IS NOT NULL AND avg_price < previous_low""",
    "price_volatility": """
        SELECT product_id, CAST(count(*) AS BIGINT) AS priced_days, avg(avg_price) AS mean_price,
               CASE WHEN count(*) < 2 THEN NULL WHEN max(avg_price) - min(avg_price) < 1e-9 THEN 0.0
                    ELSE stddev_samp(avg_price) END AS price_stddev
        FROM ({h}) WHERE avg_price IS NOT NULL GROUP BY product_id""",
    "category_daily_prices": """
        SELECT category, price_date, avg(avg_price) AS avg_price, CAST(count(DISTINCT product_id) AS BIGINT) AS products
        FROM ({h}) GROUP BY category, price_date""",
    "drop_streaks": """
        WITH r AS (
          SELECT product_id, price_date, price_trend = 'PRICE_DROP' AS d,
                 row_number() OVER w AS pos,
                 sum(CASE WHEN price_trend = 'PRICE_DROP' THEN 0 ELSE 1 END) OVER w AS run
          FROM ({h})
          WINDOW w AS (PARTITION BY product_id ORDER BY price_date, product_name, category NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
        runs AS (SELECT product_id, run, count(*) AS len, min(pos) AS sp, arg_min(price_date, pos) AS sd
                 FROM r WHERE d GROUP BY product_id, run),
        best AS (SELECT product_id, len, sd, row_number() OVER (PARTITION BY product_id ORDER BY len DESC, sp) AS k
                 FROM runs)
        SELECT i.product_id, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_run, b.sd AS run_start
        FROM (SELECT DISTINCT product_id FROM ({h})) i LEFT JOIN best b ON b.product_id = i.product_id AND b.k = 1""",
}

WEEKLY_PRICES_SQL = """
SELECT product_id, CAST(date_trunc('week', CAST(scraped_at AS TIMESTAMP)) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS observations,
       CASE WHEN count(price) > 0 THEN CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE)
            / (CAST(count(price) AS DOUBLE) * 10000.0) END AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM price_observations GROUP BY ALL
"""

FILLED_DAILY_PRICES_SQL = """
WITH dp AS (
  SELECT product_id, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS d,
         CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE) / (CAST(count(price) AS DOUBLE) * 10000.0) AS p
  FROM price_observations WHERE price IS NOT NULL GROUP BY ALL),
span AS (SELECT product_id, min(d) AS lo, max(d) AS hi FROM dp GROUP BY product_id),
cal AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS price_date FROM span)
SELECT c.product_id, c.price_date,
       (SELECT arg_max(p, d) FROM dp WHERE dp.product_id = c.product_id AND dp.d <= c.price_date) AS price,
       NOT EXISTS (SELECT 1 FROM dp WHERE dp.product_id = c.product_id AND dp.d = c.price_date) AS filled
FROM cal c
"""


def source_price_spread(obs: DataFrame) -> DataFrame:
    """Per product id and day: the cheapest and dearest store by mean price, and the spread.

    Store means are exact; ties between stores go to the store name that
    sorts first.  Days with no priced observation give no row.
    """
    per_store = aggregate_state(with_observed_day(obs), ["product_id", "price_date", "source"]).filter(
        F.col("price_count") > 0
    )
    per_store = per_store.withColumn("mean", money.mean_from_units("price_units", "price_count"))
    return per_store.groupBy("product_id", "price_date").agg(
        F.count(F.lit(1)).alias("stores"),
        F.min(F.struct("mean", "source")).alias("lo"),
        F.min(F.struct(-F.col("mean"), F.col("source"))).alias("hi"),
    ).select(
        "product_id",
        "price_date",
        "stores",
        F.col("lo.source").alias("cheapest_source"),
        F.col("lo.mean").alias("cheapest_price"),
        F.col("hi.source").alias("dearest_source"),
        (-F.col("hi.col1")).alias("dearest_price"),
        ((-F.col("hi.col1")) - F.col("lo.mean")).alias("spread"),
    )


SOURCE_PRICE_SPREAD_SQL = """
WITH s AS (
  SELECT product_id, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS price_date, source,
         CAST(sum(CAST(round(price * 10000) AS BIGINT)) AS DOUBLE) / (CAST(count(price) AS DOUBLE) * 10000.0) AS m
  FROM price_observations WHERE price IS NOT NULL GROUP BY ALL)
SELECT product_id, price_date, CAST(count(*) AS BIGINT) AS stores,
       arg_min(source, (m, source)) AS cheapest_source, min(m) AS cheapest_price,
       arg_min(source, (-m, source)) AS dearest_source, max(m) AS dearest_price, max(m) - min(m) AS spread
FROM s GROUP BY product_id, price_date
"""
