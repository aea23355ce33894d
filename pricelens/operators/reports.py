"""Dashboard answers over staged observations and the price history.

All figures are DataFrames, not driver-side scalars: the headline figures are
one aggregate over a tagged union, so they need no join and a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import money
from pricelens.schemas import HISTORY_COLUMNS, NO_CHANGE, PRICE_DROP, PRICE_INCREASE

DEFAULT_TOP_K = 10
DEFAULT_SELECTION = 3


def price_drops(hist: DataFrame) -> DataFrame:
    """History rows labelled as a price drop, over every date."""
    return hist.filter(F.col("price_trend") == F.lit(PRICE_DROP))


def product_catalog(obs: DataFrame) -> DataFrame:
    """Distinct (product_name, category) pairs; a NULL category is one value."""
    return obs.select("product_name", "category").distinct()


def product_names(obs: DataFrame) -> DataFrame:
    """Distinct product names, the choices for product selection."""
    return obs.select("product_name").distinct()


def total_products(obs: DataFrame) -> DataFrame:
    """Number of distinct name and category pairs (not of ids)."""
    return product_catalog(obs).agg(F.count(F.lit(1)).alias("total_products"))


def price_drop_count(hist: DataFrame) -> DataFrame:
    """Number of drop rows in the whole history."""
    return hist.agg(F.count_if(F.col("price_trend") == F.lit(PRICE_DROP)).cast("long").alias("price_drop_count"))


def avg_price_drop(hist: DataFrame) -> DataFrame:
    """Absolute mean change over drop rows, in money; NULL when there is no drop."""
    is_drop = F.col("price_trend") == F.lit(PRICE_DROP)
    return hist.agg(F.abs(F.avg(F.when(is_drop, F.col("price_change")))).alias("avg_price_drop"))


def category_count(obs: DataFrame) -> DataFrame:
    """Number of distinct category values, NULL counted as one."""
    return obs.select("category").distinct().agg(F.count(F.lit(1)).alias("category_count"))


def dashboard_kpis(hist: DataFrame) -> DataFrame:
    """The four headline figures in one row, from one pass over the history.

    Every observation falls in exactly one history row with its name and
    category, so the distinct pairs and categories of the history equal those
    of the observations.
    """
    change = F.when(F.col("price_trend") == PRICE_DROP, F.col("price_change"))
    pairs = hist.groupBy("product_name", "category").agg(F.count(change).alias("drops"), F.sum(change).alias("change_sum"))
    categories = pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("drops").alias("drops"), F.sum("change_sum").alias("change_sum")
    )
    return categories.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("total_products"),
        F.coalesce(F.sum("drops"), F.lit(0)).cast("long").alias("price_drop_count"),
        F.abs(F.try_divide(F.sum("change_sum"), F.sum("drops"))).alias("avg_price_drop"),
        F.count(F.lit(1)).alias("category_count"),
    )


def headline_figures(pairs: DataFrame, drops: DataFrame) -> DataFrame:
    """The dashboard's figures from the distinct name and category pairs and from partial ``drops`` and ``change_sum``."""
    products = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_products"), F.count(F.lit(1)).alias("category_count")
    )
    changes = drops.agg(
        F.coalesce(F.sum("drops"), F.lit(0)).cast("long").alias("price_drop_count"),
        F.abs(F.try_divide(F.sum("change_sum"), F.sum("drops"))).alias("avg_price_drop"),
    )
    return products.crossJoin(changes).select("total_products", "price_drop_count", "avg_price_drop", "category_count")


def category_stats(hist: DataFrame) -> DataFrame:
    """Per category: mean of daily means, lowest and highest daily price, distinct ids."""
    return hist.groupBy("category").agg(
        F.avg("avg_price").alias("avg_price"),
        F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"),
        F.count_distinct("product_id").alias("product_count"),
    )


def category_report(hist: DataFrame) -> DataFrame:
    """Category statistics under the dashboard's column labels."""
    return category_stats(hist).withColumnsRenamed(
        {
            "category": "Category",
            "avg_price": "Avg Price",
            "lowest_price": "Lowest",
            "highest_price": "Highest",
            "product_count": "Products",
        }
    )


def products_per_category(obs: DataFrame) -> DataFrame:
    """Distinct product names per non-NULL category, in category order."""
    return (
        obs.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count_distinct("product_name").alias("product_count"))
        .orderBy("category")
    )


def price_range(obs: DataFrame) -> DataFrame:
    """Overall lowest and highest observed price."""
    return obs.agg(F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))


def default_products(obs: DataFrame, n: int = DEFAULT_SELECTION) -> DataFrame:
    """The first ``n`` distinct names by code point, the default selection."""
    return product_names(obs).orderBy("product_name").limit(n)


def select_products(hist: DataFrame, names: list[str]) -> DataFrame:
    """History rows whose name is one of ``names`` exactly, whatever their id."""
    if not names:
        return hist.limit(0)
    return hist.filter(F.col("product_name").isin(list(names)))


def select_default_products(hist: DataFrame, obs: DataFrame, n: int = DEFAULT_SELECTION) -> DataFrame:
    """History rows of the default selection, joined on the selected names.

    The selection is at most ``n`` rows, so the join broadcasts it.
    """
    chosen = F.broadcast(default_products(obs, n))
    return hist.join(chosen, on="product_name", how="left_semi").select(*hist.columns)


def price_series(selected: DataFrame) -> DataFrame:
    """Charting series: one point per selected history row, in name and date order."""
    return selected.select("product_name", "price_date", "product_id", "category", "avg_price").orderBy(
        F.col("product_name").asc_nulls_last(),
        F.col("price_date").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    )


def top_price_drops(hist: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most negative single-day changes among drop rows, over all dates."""
    return (
        price_drops(hist)
        .orderBy(
            F.col("price_change").asc(),
            F.col("product_id").asc(),
            F.col("price_date").asc(),
            F.col("product_name").asc(),
            F.col("category").asc_nulls_last(),
        )
        .limit(k)
        .select(*HISTORY_COLUMNS)
    )


def top_drops_report(hist: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top drops under the dashboard's labels, amounts rounded half to even."""
    return top_price_drops(hist, k).select(
        F.col("product_name").alias("Product"),
        F.col("price_date").alias("Date"),
        money.round_half_even("avg_price").alias("Current Price"),
        money.round_half_even("price_change").alias("Price Drop"),
    )


def deepest_discounts(staged: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` observations furthest below their list price."""
    return (
        staged.filter(F.col("discount_pct").isNotNull())
        .orderBy(
            F.col("discount_pct").desc(),
            F.col("product_id").asc(),
            F.col("scraped_at").asc(),
            F.col("source").asc(),
        )
        .limit(k)
        .select("product_id", "product_name", "category", "price", "base_price", "scraped_at", "discount_pct")
    )


def latest_prices(hist: DataFrame) -> DataFrame:
    """Each id's last history row in the history order: current mean, previous price, trend."""
    order = F.struct(
        F.col("price_date"),
        F.col("product_name"),
        F.col("category").isNull().alias("category_missing"),
        F.col("category"),
    )
    cols = ["product_name", "category", "price_date", "avg_price", "prev_price", "price_change", "price_trend"]
    last = hist.groupBy("product_id").agg(F.max_by(F.struct(*cols), order).alias("last"))
    return last.select("product_id", *[F.col(f"last.{c}").alias(c) for c in cols])


def daily_trend_summary(hist: DataFrame) -> DataFrame:
    """Per day, the numbers of rows that dropped, rose or stayed unchanged."""
    trend = F.col("price_trend")
    return hist.groupBy("price_date").agg(
        F.count_if(trend == PRICE_DROP).cast("long").alias("drops"),
        F.count_if(trend == PRICE_INCREASE).cast("long").alias("increases"),
        F.count_if(trend == NO_CHANGE).cast("long").alias("unchanged"),
        F.count(F.lit(1)).alias("history_rows"),
    )


# Reference SQL (DuckDB) for the reports, each over the price history view.
PRODUCT_CATALOG_SQL = "SELECT DISTINCT product_name, category FROM price_observations"
PRODUCT_NAMES_SQL = "SELECT DISTINCT product_name FROM price_observations"
TOTAL_PRODUCTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_products FROM (SELECT DISTINCT product_name, category FROM price_observations)"
)
CATEGORY_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS category_count FROM (SELECT DISTINCT category FROM price_observations)"
)
PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(count(DISTINCT product_name) AS BIGINT) AS product_count
FROM price_observations WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""
PRICE_RANGE_SQL = "SELECT min(price) AS lowest_price, max(price) AS highest_price FROM price_observations"
DEFAULT_PRODUCTS_SQL = """
SELECT product_name FROM (SELECT DISTINCT product_name FROM price_observations)
ORDER BY product_name LIMIT 3
"""


def history_sql(history_sql_text: str) -> dict[str, str]:
    """Reference SQL for the reports derived from the history SQL text."""
    h = f"({history_sql_text})"
    return {
        "price_drops": f"SELECT * FROM {h} WHERE price_trend = 'PRICE_DROP'",
        "price_drop_count": f"SELECT CAST(count(*) FILTER (WHERE price_trend = 'PRICE_DROP') AS BIGINT) AS price_drop_count FROM {h}",
        "avg_price_drop": f"SELECT abs(avg(price_change) FILTER (WHERE price_trend = 'PRICE_DROP')) AS avg_price_drop FROM {h}",
        "category_stats": f"""
            SELECT category, avg(avg_price) AS avg_price, min(min_price) AS lowest_price,
                   max(max_price) AS highest_price, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
            FROM {h} GROUP BY category""",
        "dashboard_kpis": f"""
            SELECT ({TOTAL_PRODUCTS_SQL}) AS total_products,
                   (SELECT CAST(count(*) FILTER (WHERE price_trend = 'PRICE_DROP') AS BIGINT) FROM {h}) AS price_drop_count,
                   (SELECT abs(avg(price_change) FILTER (WHERE price_trend = 'PRICE_DROP')) FROM {h}) AS avg_price_drop,
                   ({CATEGORY_COUNT_SQL}) AS category_count""",
        "top_price_drops": f"""
            SELECT * FROM {h} WHERE price_trend = 'PRICE_DROP'
            ORDER BY price_change, product_id, price_date, product_name, category NULLS LAST LIMIT 10""",
        "latest_prices": f"""
            SELECT product_id, product_name, category, price_date, avg_price, prev_price, price_change, price_trend
            FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                    ORDER BY price_date DESC, product_name DESC, category DESC NULLS FIRST) AS rn FROM {h})
            WHERE rn = 1""",
        "daily_trend_summary": f"""
            SELECT price_date,
                   CAST(count(*) FILTER (WHERE price_trend = 'PRICE_DROP') AS BIGINT) AS drops,
                   CAST(count(*) FILTER (WHERE price_trend = 'PRICE_INCREASE') AS BIGINT) AS increases,
                   CAST(count(*) FILTER (WHERE price_trend = 'NO_CHANGE') AS BIGINT) AS unchanged,
                   CAST(count(*) AS BIGINT) AS history_rows
            FROM {h} GROUP BY price_date""",
        "top_drops_report": f"""
            SELECT product_name AS "Product", price_date AS "Date",
                   round_even(avg_price, 2) AS "Current Price", round_even(price_change, 2) AS "Price Drop"
            FROM {h} WHERE price_trend = 'PRICE_DROP'
            ORDER BY price_change, product_id, price_date, product_name, category NULLS LAST LIMIT 10""",
        "category_report": f"""
            SELECT category AS "Category", avg(avg_price) AS "Avg Price", min(min_price) AS "Lowest",
                   max(max_price) AS "Highest", CAST(count(DISTINCT product_id) AS BIGINT) AS "Products"
            FROM {h} GROUP BY category""",
        "select_products": f"""
            SELECT * FROM {h} WHERE product_name IN ({DEFAULT_PRODUCTS_SQL})""",
        "price_series": f"""
            SELECT product_name, price_date, product_id, category, avg_price FROM {h}
            WHERE product_name IN ({DEFAULT_PRODUCTS_SQL})
            ORDER BY product_name, price_date, product_id, category NULLS LAST""",
    }


DEEPEST_DISCOUNTS_SQL = """
SELECT product_id, product_name, category, price, base_price, scraped_at, discount_pct
FROM (
  SELECT product_id, product_name, category, price, base_price, CAST(scraped_at AS TIMESTAMP) AS scraped_at, source,
         CAST(round((base_price - price) / nullif(base_price, 0) * 100, 2) AS DOUBLE) AS discount_pct
  FROM price_observations)
WHERE discount_pct IS NOT NULL
ORDER BY discount_pct DESC, product_id, scraped_at, source
LIMIT 10
"""


SNAPSHOT_COLUMNS = [
    "section", "position", "product_id", "product_name", "category", "price_date", "metric", "value",
]


def _snapshot_rows(df: DataFrame, section: str, metric_cols: list[str], position=None) -> DataFrame:
    """Long rows (one per metric) for one dashboard section."""
    cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in ("product_id", "product_name", "category", "price_date")}
    pos = position if position is not None else F.lit(None).cast("int")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_cols])
    )
    return df.select(
        F.lit(section).alias("section"),
        pos.cast("int").alias("position"),
        cols["product_id"].cast("string").alias("product_id"),
        cols["product_name"].cast("string").alias("product_name"),
        cols["category"].cast("string").alias("category"),
        cols["price_date"].cast("date").alias("price_date"),
        stacked.alias("m"),
    ).select(*SNAPSHOT_COLUMNS[:6], "m.metric", "m.value")


def dashboard_snapshot(hist: DataFrame) -> DataFrame:
    """One dashboard render as long rows: figures, default series, top drops, categories.

    All sections derive from the same ``hist`` frame, which the caller should
    pass as a stored snapshot so that every section sees one history.
    """
    from pyspark.sql import Window

    kpis = _snapshot_rows(dashboard_kpis(hist), "kpi", ["total_products", "price_drop_count", "avg_price_drop", "category_count"])
    series = price_series(select_default_products(hist, hist))
    series = _snapshot_rows(series, "series", ["avg_price"])
    top = top_price_drops(hist).withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(
                F.col("price_change").asc(), F.col("product_id").asc(), F.col("price_date").asc(),
                F.col("product_name").asc(), F.col("category").asc_nulls_last(),
            )
        ),
    )
    top = _snapshot_rows(top, "top_drops", ["avg_price", "price_change"], F.col("rank"))
    cats = _snapshot_rows(category_stats(hist), "category", ["avg_price", "lowest_price", "highest_price", "product_count"])
    return kpis.unionByName(series).unionByName(top).unionByName(cats)
