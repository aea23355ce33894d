"""Approximate answers for data too large to count exactly.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed few kilobytes however many rows a hot group holds;
quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
Both are partial aggregates, so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import time

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000

QUARTILES = [0.25, 0.5, 0.75]

# Share of all rows that makes a product busy.
BUSY_SHARE = 0.01


def approx_products_per_category(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct product ids per category (NULL a group), at least 1."""
    return obs.groupBy("category").agg(
        F.greatest(F.approx_count_distinct("product_id", rsd), F.lit(1)).cast("long").alias("est_products")
    )


def approx_daily_distinct_products(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct product ids observed each day."""
    return obs.groupBy(time.price_date("scraped_at").alias("price_date")).agg(
        F.approx_count_distinct("product_id", rsd).cast("long").alias("est_products")
    )


def approx_price_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and median of observed prices per category."""
    q = F.percentile_approx("price", QUARTILES, accuracy)
    agg = obs.filter(F.col("price").isNotNull()).groupBy("category").agg(q.alias("_q"))
    return agg.select(
        "category",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_busiest_products(obs: DataFrame, share: float = BUSY_SHARE) -> DataFrame:
    """Every product id holding at least ``share`` of all rows, with its row count.

    Per-id counts are a partial aggregate (each task sends one count per id),
    so the counts are exact at the cost of one small shuffle; the threshold
    comes from the total row count, a single number.
    """
    total = obs.count()
    counts = obs.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_observations"))
    return counts.filter(F.col("est_observations") >= F.lit(share * total))
