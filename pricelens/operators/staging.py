"""Staging of raw observations.

Staging keeps every raw row, repeats included, types the capture time and
adds the discount from list price.  It neither filters nor deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import money, time
from pricelens.schemas import OBSERVATION_COLUMNS

STAGED_COLUMNS = OBSERVATION_COLUMNS + ["discount_pct"]


def stage_products(obs: DataFrame) -> DataFrame:
    """The nine raw columns with ``scraped_at`` as timestamp_ntz, plus ``discount_pct``."""
    return obs.select(
        *[
            time.observed_at("scraped_at").alias("scraped_at") if c == "scraped_at" else F.col(c)
            for c in OBSERVATION_COLUMNS
        ],
        money.discount_pct("price", "base_price").alias("discount_pct"),
    )


def observation_time(obs: DataFrame) -> DataFrame:
    """Capture text, its zone-less timestamp and its calendar day for every row."""
    ts = time.observed_at("scraped_at")
    return obs.select(
        "product_id",
        "scraped_at",
        ts.alias("observed_at"),
        F.to_date(ts).alias("price_date"),
    )


def discount_table(obs: DataFrame) -> DataFrame:
    """Product id, price, list price and discount for every observation."""
    return obs.select(
        "product_id",
        "price",
        "base_price",
        money.discount_pct("price", "base_price").alias("discount_pct"),
    )


# Reference SQL (DuckDB) for the staged rows.
STAGE_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price, base_price, rating, review_count,
       CAST(scraped_at AS TIMESTAMP) AS scraped_at, source,
       CAST(round((base_price - price) / nullif(base_price, 0) * 100, 2) AS DOUBLE) AS discount_pct
FROM price_observations
"""

# Reference SQL (DuckDB) for capture-time typing.
OBSERVATION_TIME_SQL = """
SELECT product_id, scraped_at, CAST(scraped_at AS TIMESTAMP) AS observed_at,
       CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS price_date
FROM price_observations
"""

# Reference SQL (DuckDB) for the discount percentage.
DISCOUNT_PCT_SQL = """
SELECT product_id, price, base_price,
       CAST(round((base_price - price) / nullif(base_price, 0) * 100, 2) AS DOUBLE) AS discount_pct
FROM price_observations
"""
