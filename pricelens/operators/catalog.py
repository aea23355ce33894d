"""Product catalogue: surrogate ids, collisions, a date spine and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default number of distinct id suffixes.
DEFAULT_ID_MODULUS = 10000

# Default end of the tracking window and its length in days.
DEFAULT_CALENDAR_END = dt.datetime(2026, 5, 31, 0, 0, 0)
DEFAULT_CALENDAR_DAYS = 90

CATALOGUE_COLUMNS = ["category", "product_name", "base_price", "rating", "review_count"]


def product_id_of(category: Column | str, name: Column | str, modulus: int = DEFAULT_ID_MODULUS) -> Column:
    """Surrogate id: upper-cased category prefix, ``--``, then an MD5-derived number.

    The number is the first eight hex digits of the MD5 of the name's UTF-8
    bytes, as an unsigned integer, modulo ``modulus``, zero-padded to at least
    four digits.  The same name and category give the same id in any run.
    """
    c = F.col(category) if isinstance(category, str) else category
    n = F.col(name) if isinstance(name, str) else name
    h = F.conv(F.substring(F.md5(n), 1, 8), 16, 10).cast("long")
    suffix = F.pmod(h, F.lit(modulus).cast("long")).cast("string")
    padded = F.when(F.length(suffix) < 4, F.lpad(suffix, 4, "0")).otherwise(suffix)
    return F.concat(F.upper(F.substring(c, 1, 3)), F.lit("--"), padded)


def derive_product_id(catalogue: DataFrame, modulus: int = DEFAULT_ID_MODULUS) -> DataFrame:
    """Every catalogue row with its surrogate product id."""
    return catalogue.select("category", "product_name", product_id_of("category", "product_name", modulus).alias("product_id"))


def product_id_collisions(catalogue: DataFrame, modulus: int = DEFAULT_ID_MODULUS) -> DataFrame:
    """Surrogate ids shared by two or more distinct (category, name) pairs."""
    pairs = catalogue.select("category", "product_name").distinct()
    return (
        derive_product_id(pairs, modulus)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("products"))
        .filter(F.col("products") > 1)
    )


def catalog_calendar(
    catalogue: DataFrame, end: dt.datetime = DEFAULT_CALENDAR_END, days: int = DEFAULT_CALENDAR_DAYS
) -> DataFrame:
    """One row per catalogue row and day: ``end - days + d`` days for d in 0 .. days - 1.

    Each row generates its own days, so the spine needs no join.
    """
    if days <= 0:
        return catalogue.select(*CATALOGUE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("scraped_at")).limit(0)
    end_ts = F.lit(end).cast("timestamp_ntz")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d")
    spine = catalogue.select(*CATALOGUE_COLUMNS, offsets)
    return spine.select(
        *CATALOGUE_COLUMNS,
        F.timestamp_add("DAY", F.col("_d") - F.lit(days), end_ts).alias("scraped_at"),
    )


def unobserved_catalogue_items(catalogue: DataFrame, obs: DataFrame) -> DataFrame:
    """Catalogue pairs that no observation matches exactly on category and name."""
    seen = obs.select("category", "product_name").distinct()
    pairs = catalogue.select("category", "product_name").distinct()
    return pairs.join(seen, on=["category", "product_name"], how="left_anti")


# Reference SQL (DuckDB) for the catalogue operators.
DERIVE_PRODUCT_ID_SQL = """
SELECT category, product_name,
       upper(substr(category, 1, 3)) || '--' ||
       lpad(CAST(CAST(('0x' || substr(md5(product_name), 1, 8)) AS UBIGINT) % 10000 AS VARCHAR), 4, '0') AS product_id
FROM product_catalogue
"""
PRODUCT_ID_COLLISIONS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS products
FROM (SELECT DISTINCT category, product_name, product_id FROM ({DERIVE_PRODUCT_ID_SQL}))
GROUP BY product_id HAVING count(*) > 1
"""
CATALOG_CALENDAR_SQL = """
SELECT category, product_name, base_price, rating, review_count,
       TIMESTAMP '2026-05-31 00:00:00' - INTERVAL 90 DAY + d * INTERVAL 1 DAY AS scraped_at
FROM product_catalogue, range(90) t(d)
"""
UNOBSERVED_CATALOGUE_ITEMS_SQL = """
SELECT DISTINCT category, product_name FROM product_catalogue c
WHERE NOT EXISTS (SELECT 1 FROM price_observations o
                  WHERE o.category = c.category AND o.product_name = c.product_name)
"""
