"""Daily roll-up and day-to-day price history: the core computation.

``daily_state`` groups observations by product id, name, category and day and
keeps mergeable exact-mean parts (unit sums and counts) next to the means, so
stored state can be combined with new batches without rereading old rows.
``history_from_state`` adds the previous observed mean of the same id, the
change and the trend label with one window over the product id.

Plan shape: a partial hash aggregate on the map side (a hot product seen many
times a day collapses to one row per task before the shuffle), a final
aggregate after an exchange on the group key, then one exchange on
``product_id`` for the window, which sees about one row per product and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import money
from pricelens.schemas import (
    DAILY_COLUMNS,
    DAILY_KEY,
    HISTORY_COLUMNS,
    NO_CHANGE,
    PRICE_DROP,
    PRICE_INCREASE,
)

# Mergeable parts of the daily means, kept in stored state.
STATE_PARTS = ["price_units", "price_count", "rating_units", "rating_count"]

STATE_COLUMNS = DAILY_KEY + STATE_PARTS + ["min_price", "max_price"]


def with_observed_day(obs: DataFrame) -> DataFrame:
    """Add ``price_date``, the calendar day of ``scraped_at`` (text or timestamp)."""
    ts = F.col("scraped_at")
    if not isinstance(obs.schema["scraped_at"].dataType, (T.TimestampNTZType, T.TimestampType)):
        ts = ts.cast("timestamp_ntz")
    return obs.withColumn("price_date", F.to_date(ts))


def aggregate_state(obs_with_day: DataFrame, key: list[str]) -> DataFrame:
    """Exact-mean parts, minimum and maximum price per group of ``key``."""
    return obs_with_day.groupBy(*key).agg(
        *money.exact_mean_parts("price", "price"),
        *money.exact_mean_parts("rating", "rating"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def merge_state(states: DataFrame) -> DataFrame:
    """One row per daily group from the mergeable parts of several batches."""
    least_and_most = [F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")]
    return states.groupBy(*DAILY_KEY).agg(*[F.sum(part).alias(part) for part in STATE_PARTS], *least_and_most)


def with_means(state: DataFrame) -> DataFrame:
    """Add ``avg_price`` and ``avg_rating`` from the stored parts."""
    return state.withColumns(
        {
            "avg_price": money.mean_from_units("price_units", "price_count"),
            "avg_rating": money.mean_from_units("rating_units", "rating_count"),
        }
    )


def daily_state(obs: DataFrame) -> DataFrame:
    """One row per (product_id, product_name, category, price_date) with mergeable parts."""
    return with_means(aggregate_state(with_observed_day(obs), DAILY_KEY))


def daily_prices(obs: DataFrame) -> DataFrame:
    """Mean, lowest and highest price and mean rating per product id, name, category and day.

    Every row counts, repeats included, sources are pooled, NULL values are
    ignored, a NULL category is a group value and missing days get no row.
    """
    return daily_state(obs).select(*DAILY_COLUMNS)


def history_order(prefix: str = "") -> list[Column]:
    """Order of an id's daily rows: date, then name, then category with NULL last."""
    return [
        F.col(f"{prefix}price_date").asc(),
        F.col(f"{prefix}product_name").asc(),
        F.col(f"{prefix}category").asc_nulls_last(),
    ]


def id_window() -> Window:
    return Window.partitionBy("product_id").orderBy(*history_order())


def trend_label(sign: Column, prev_price: Column) -> Column:
    """PRICE_DROP / PRICE_INCREASE from the exact sign of the change, else NO_CHANGE."""
    return (
        F.when(prev_price.isNotNull() & (sign < 0), F.lit(PRICE_DROP))
        .when(prev_price.isNotNull() & (sign > 0), F.lit(PRICE_INCREASE))
        .otherwise(F.lit(NO_CHANGE))
    )


def history_from_state(state: DataFrame, window: Window | None = None) -> DataFrame:
    """Add prev_price, price_change and price_trend to daily state rows.

    ``prev_price`` is the mean of the same id's previous observed row however
    many days earlier, NULL on the first row and not skipping NULL means.
    The trend compares the exact means, so equal price multisets never show a
    change and any nonzero exact difference decides the label.
    """
    w = window or id_window()
    lagged = state.withColumns(
        {
            "prev_price": F.lag("avg_price").over(w),
            "_prev_units": F.lag("price_units").over(w),
            "_prev_count": F.lag("price_count").over(w),
        }
    )
    sign = money.compare_means("price_units", "price_count", "_prev_units", "_prev_count")
    return lagged.withColumns(
        {
            "price_change": F.col("avg_price") - F.col("prev_price"),
            "price_trend": trend_label(sign, F.col("prev_price")),
        }
    ).drop("_prev_units", "_prev_count")


def order_history(hist: DataFrame, order: str | None) -> DataFrame:
    """Optional presentation order: ``"product"`` (id up, date down) or ``"latest"`` (date down)."""
    if order is None:
        return hist
    if order == "product":
        return hist.orderBy(F.col("product_id").asc(), F.col("price_date").desc())
    if order == "latest":
        return hist.orderBy(F.col("price_date").desc())
    raise ValueError(f"unknown history order: {order!r}")


def price_history(obs: DataFrame, order: str | None = None) -> DataFrame:
    """Daily price history per product: daily roll-up, previous price, change and trend."""
    hist = history_from_state(daily_state(obs)).select(*HISTORY_COLUMNS)
    return order_history(hist, order)


def prev_price(obs: DataFrame) -> DataFrame:
    return price_history(obs).select(*DAILY_KEY, "avg_price", "prev_price")


def price_change(obs: DataFrame) -> DataFrame:
    return price_history(obs).select(*DAILY_KEY, "price_change")


def price_trend(obs: DataFrame) -> DataFrame:
    return price_history(obs).select(*DAILY_KEY, "price_trend")


# Reference SQL (DuckDB) for the price history; exact means in fixed point
# and the trend from the exact sign of the difference of means.
PRICE_HISTORY_SQL = """
WITH daily AS (
    SELECT product_id, product_name, category,
           CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS price_date,
           sum(CAST(round(price * 10000) AS BIGINT)) AS pu,
           count(price) AS pn,
           min(price) AS min_price, max(price) AS max_price,
           sum(CAST(round(rating * 10000) AS BIGINT)) AS ru,
           count(rating) AS rn
    FROM price_observations
    GROUP BY ALL
), lagged AS (
    SELECT *,
           CASE WHEN pn > 0 THEN CAST(pu AS DOUBLE) / (CAST(pn AS DOUBLE) * 10000.0) END AS avg_price,
           CASE WHEN rn > 0 THEN CAST(ru AS DOUBLE) / (CAST(rn AS DOUBLE) * 10000.0) END AS avg_rating,
           lag(pu) OVER w AS ppu, lag(pn) OVER w AS ppn
    FROM daily
    WINDOW w AS (PARTITION BY product_id ORDER BY price_date, product_name, category NULLS LAST)
), hist AS (
    SELECT product_id, product_name, category, price_date, avg_price, min_price, max_price, avg_rating,
           CASE WHEN ppn > 0 THEN CAST(ppu AS DOUBLE) / (CAST(ppn AS DOUBLE) * 10000.0) END AS prev_price,
           CASE WHEN pn > 0 AND ppn > 0
                THEN sign(CAST(pu AS HUGEINT) * ppn - CAST(ppu AS HUGEINT) * pn) END AS s
    FROM lagged
)
SELECT product_id, product_name, category, price_date, avg_price, min_price, max_price, avg_rating,
       prev_price, avg_price - prev_price AS price_change,
       CASE WHEN prev_price IS NOT NULL AND s < 0 THEN 'PRICE_DROP'
            WHEN prev_price IS NOT NULL AND s > 0 THEN 'PRICE_INCREASE'
            ELSE 'NO_CHANGE' END AS price_trend
FROM hist
"""

# Reference SQL (DuckDB) for the daily roll-up alone.
DAILY_PRICES_SQL = f"""
SELECT product_id, product_name, category, price_date, avg_price, min_price, max_price, avg_rating
FROM ({PRICE_HISTORY_SQL})
"""
