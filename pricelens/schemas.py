"""Declared schemas and fixed labels.

Schemas are declared rather than inferred: inference costs a second scan and
would type the capture time as a zoned timestamp.
"""

from pyspark.sql import types as T

# Columns of a raw price observation, in stored order.
OBSERVATION_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "price",
    "base_price",
    "rating",
    "review_count",
    "scraped_at",
    "source",
]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("scraped_at", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# Grouping key of the daily roll-up and of the price history.
DAILY_KEY = ["product_id", "product_name", "category", "price_date"]

DAILY_COLUMNS = DAILY_KEY + ["avg_price", "min_price", "max_price", "avg_rating"]

HISTORY_COLUMNS = DAILY_COLUMNS + ["prev_price", "price_change", "price_trend"]

# Trend labels of the price history.
PRICE_DROP = "PRICE_DROP"
PRICE_INCREASE = "PRICE_INCREASE"
NO_CHANGE = "NO_CHANGE"

# Columns of one extracted product listing.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)
