"""Data-quality checks on raw observations.

Repeated rows are handled by counting equal rows with a grouped aggregate,
which collapses a hot group of copies map-side.  Where the repeated copies
themselves must be returned they are regenerated from the count in bounded
chunks (``expand_copies``), so no task ever holds a whole group of copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import money, time
from pricelens.schemas import OBSERVATION_COLUMNS

# Rows generated per chunk when a count is expanded back into copies.
COPY_CHUNK = 100_000

# Rows that a task groups at most, on average; each distinct one takes some 300 bytes.
GROUPED_ROWS = 500_000

BAD_TIME = "bad_time"
BAD_VALUE = "bad_value"
REPEAT = "repeat"


def expand_copies(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, in chunks of at most ``chunk`` rows.

    A first generator emits one row per chunk (a count of n yields about
    n / chunk chunk rows), the chunks are spread over tasks, and a second
    generator emits the rows of each chunk.  Rows with a count below 1 vanish.
    """
    n = F.col(count_col)
    chunks = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    chunks = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    # An explicit partition count: chunk rows are tiny, and adaptive execution
    # would otherwise coalesce them back into one task.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    rows = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return rows.drop("_chunk", "_size", "_i", count_col)


def _sighting() -> Column:
    return F.xxhash64("product_id", "scraped_at")


def _crowded_sightings(obs: DataFrame, total: int, grouped_rows: int) -> list[int]:
    """Hashes of the id and capture time that more than ``grouped_rows`` of all rows share."""
    sightings = obs.select(_sighting().alias("h"))
    # Finds every hash above the share, and some below it, which the exact count then drops.
    found = sightings.freqItems(["h"], support=max(grouped_rows / total, 1e-4)).first()[0]
    counts = sightings.filter(F.col("h").isin(found)).groupBy("h").count()
    return [r.h for r in counts.filter(F.col("count") > grouped_rows).collect()]


def count_copies(obs: DataFrame, grouped_rows: int = GROUPED_ROWS) -> DataFrame:
    """Each distinct row once, with its number of ``copies`` (NULLs equal, text exact).

    A task holds the distinct rows that it groups in memory, so a large table is
    first dealt out by value, over as many tasks as its number of rows asks for.
    That brings all copies of a row to one task.  Rows with too many copies for
    one share their id and capture time with as many others; rows of such
    sightings are counted where they are read, and only the counts are moved.
    """
    rows = obs.select(*OBSERVATION_COLUMNS)

    def counted(part: DataFrame) -> DataFrame:
        return part.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    total = rows.count()
    if total <= grouped_rows:
        return counted(rows)
    parts = max(math.ceil(total / grouped_rows), int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    crowded = _crowded_sightings(rows, total, grouped_rows)
    if not crowded:
        return counted(rows.repartition(parts, *OBSERVATION_COLUMNS))
    is_crowded = _sighting().isin(crowded)
    dealt = rows.filter(~is_crowded).repartition(parts, *OBSERVATION_COLUMNS)
    return counted(dealt).unionByName(counted(rows.filter(is_crowded)))


def _blank(c: Column) -> Column:
    return F.regexp_like(c, F.lit(r"(?U)\A\s*\z"))


def _bad_number(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ((x < 0) | ~money.finite(x))


def quarantine_reason(obs: DataFrame) -> DataFrame:
    """Add ``reason``: bad_time, bad_value, or NULL for a clean row."""
    bad_value = (
        _bad_number("price")
        | _bad_number("base_price")
        | _bad_number("rating")
        | (F.col("review_count") < 0)
        | _blank(F.col("product_id"))
    )
    reason = F.when(~time.is_time_text("scraped_at"), F.lit(BAD_TIME)).when(bad_value, F.lit(BAD_VALUE))
    return obs.withColumn("reason", reason)


# Values of ``outcome``: the table a validated row belongs to.
CLEAN = "clean_observations"
QUARANTINED = "quarantined_observations"


def validation_outcomes(obs: DataFrame) -> DataFrame:
    """Every raw row once, with ``reason`` and the ``outcome`` table it belongs to.

    One grouped count over the nine columns feeds both
    tables: of n equal clean rows one is kept as clean and n - 1 are
    quarantined as repeats; bad rows are quarantined with their reason.  The
    copies are regenerated from the counts in bounded chunks.  Both tables
    come from one plan and one write, which reads the table twice (once per
    branch) rather than once per table and per check.
    """
    counted = quarantine_reason(count_copies(obs)).withColumnRenamed("copies", "_n")
    clean = F.col("reason").isNull()
    kept = counted.filter(clean).select(*OBSERVATION_COLUMNS, "reason", F.lit(CLEAN).alias("outcome"))
    copies = counted.select(
        *OBSERVATION_COLUMNS,
        F.coalesce(F.col("reason"), F.lit(REPEAT)).alias("reason"),
        F.when(clean, F.col("_n") - 1).otherwise(F.col("_n")).alias("_n"),
    )
    quarantined = expand_copies(copies, "_n").withColumn("outcome", F.lit(QUARANTINED))
    return kept.unionByName(quarantined)


def validate_observations(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (accepted, quarantined).

    Quarantined rows carry a reason: a malformed capture time, a negative or
    non-finite number or a blank id, or a repeat of another clean row (of n
    equal clean rows one is accepted and n - 1 are quarantined).
    """
    outcomes = validation_outcomes(obs)
    accepted = outcomes.filter(F.col("outcome") == CLEAN).select(*OBSERVATION_COLUMNS)
    quarantined = outcomes.filter(F.col("outcome") == QUARANTINED).select(*OBSERVATION_COLUMNS, "reason")
    return accepted, quarantined


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Distinct rows seen two or more times, with their number of copies."""
    return count_copies(obs).filter(F.col("copies") > 1)


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Raw observations with exact repeats removed (NULLs equal, text exact)."""
    return count_copies(obs).drop("copies")


def count_distinct_with_null(c: str) -> Column:
    """Distinct values of a column, NULL counted as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))


def id_name_conflicts(obs: DataFrame) -> DataFrame:
    """Ids seen under more than one name or more than one category."""
    pairs = obs.select("product_id", "product_name", "category").distinct()
    return (
        pairs.groupBy("product_id")
        .agg(
            F.count_distinct("product_name").alias("names"),
            count_distinct_with_null("category").alias("categories"),
        )
        .filter((F.col("names") > 1) | (F.col("categories") > 1))
    )


def shared_name_ids(obs: DataFrame) -> DataFrame:
    """Names used by more than one product id."""
    return (
        obs.select("product_name", "product_id")
        .distinct()
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("ids"))
        .filter(F.col("ids") > 1)
    )


def missing_observation_days(obs: DataFrame) -> DataFrame:
    """Days strictly inside each id's observed span on which it has no row."""
    days = obs.select("product_id", time.price_date("scraped_at").alias("d")).distinct()
    w = Window.partitionBy("product_id").orderBy("d")
    gaps = days.withColumn("next_d", F.lead("d").over(w)).filter(F.datediff("next_d", "d") > 1)
    return gaps.select(
        "product_id",
        F.explode(F.sequence(F.date_add("d", 1), F.date_sub("next_d", 1))).alias("missing_date"),
    )


def source_daily_coverage(obs: DataFrame) -> DataFrame:
    """Per store and day: rows, distinct products and priced rows."""
    return obs.groupBy("source", time.price_date("scraped_at").alias("price_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("product_id").alias("products"),
        F.count("price").alias("priced"),
    )


def category_backfill(obs: DataFrame) -> DataFrame:
    """Rows with NULL category, filled with the id's only non-NULL category if it has exactly one."""
    known = (
        obs.filter(F.col("category").isNotNull())
        .select("product_id", "category")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_k"), F.min("category").alias("_c"))
        .select("product_id", F.when(F.col("_k") == 1, F.col("_c")).alias("filled_category"))
    )
    missing = obs.filter(F.col("category").isNull()).select("product_id", "product_name", "scraped_at", "source")
    return missing.join(known, on="product_id", how="left").select(
        "product_id", "product_name", "scraped_at", "source", "filled_category"
    )


# Reference SQL (DuckDB) for the quality checks.
DUPLICATE_OBSERVATIONS_SQL = """
SELECT product_id, product_name, category, price, base_price, rating, review_count, scraped_at, source,
       CAST(count(*) AS BIGINT) AS copies
FROM price_observations GROUP BY ALL HAVING count(*) > 1
"""
DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM price_observations"
ID_NAME_CONFLICTS_SQL = """
SELECT product_id, CAST(count(DISTINCT product_name) AS BIGINT) AS names,
       CAST(count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS categories
FROM price_observations GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) > 1
"""
SHARED_NAME_IDS_SQL = """
SELECT product_name, CAST(count(DISTINCT product_id) AS BIGINT) AS ids
FROM price_observations GROUP BY product_name HAVING count(DISTINCT product_id) > 1
"""
MISSING_OBSERVATION_DAYS_SQL = """
WITH d AS (SELECT DISTINCT product_id, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS d FROM price_observations),
span AS (SELECT product_id, min(d) AS lo, max(d) AS hi FROM d GROUP BY product_id),
cal AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT c.product_id, c.missing_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.product_id = c.product_id AND d.d = c.missing_date)
"""
SOURCE_DAILY_COVERAGE_SQL = """
SELECT source, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS price_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(price) AS BIGINT) AS priced
FROM price_observations GROUP BY ALL
"""
CATEGORY_BACKFILL_SQL = """
WITH k AS (SELECT product_id, CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS filled_category
           FROM price_observations WHERE category IS NOT NULL GROUP BY product_id)
SELECT o.product_id, o.product_name, o.scraped_at, o.source, k.filled_category
FROM price_observations o LEFT JOIN k USING (product_id) WHERE o.category IS NULL
"""
VALIDATE_OBSERVATIONS_SQL = r"""
WITH t AS (
  SELECT *, CASE
    WHEN NOT regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
         OR try_cast(scraped_at AS TIMESTAMP) IS NULL THEN 'bad_time'
    WHEN price < 0 OR isnan(price) OR isinf(price) OR base_price < 0 OR isnan(base_price) OR isinf(base_price)
         OR rating < 0 OR isnan(rating) OR isinf(rating) OR review_count < 0
         OR regexp_matches(product_id, '^\s*$') THEN 'bad_value' END AS reason
  FROM price_observations),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, product_name, category, price, base_price, rating,
                                   review_count, scraped_at, source) AS rn
      FROM t WHERE reason IS NULL)
SELECT product_id, product_name, category, price, base_price, rating, review_count, scraped_at, source, reason
FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT product_id, product_name, category, price, base_price, rating, review_count, scraped_at, source, 'repeat'
FROM r WHERE rn > 1
"""


# A price this many times above or below its day's median is an outlier.
OUTLIER_FACTOR = 10.0

# Accuracy of the per-day median summary.
MEDIAN_ACCURACY = 10000


def price_outliers(obs: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Observations priced ``factor`` times above or below their id's median that day.

    The median comes from a mergeable quantile summary, so a product seen
    thousands of times a day never gathers its prices in one task; the join
    back to the rows is left to adaptive execution, which splits a hot key.
    Missing or zero prices, and days whose median is zero, have no ratio and
    give no row.
    """
    day = time.price_date("scraped_at")
    with_day = obs.withColumn("price_date", day)
    medians = (
        with_day.filter(F.col("price").isNotNull())
        .groupBy("product_id", "price_date")
        .agg(F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("day_median"))
        .filter(F.col("day_median") > 0)
    )
    joined = with_day.filter(F.col("price") > 0).join(medians, ["product_id", "price_date"])
    ratio = F.col("price") / F.col("day_median")
    return joined.filter((ratio >= factor) | (ratio <= 1.0 / factor)).select(
        *OBSERVATION_COLUMNS, "price_date", "day_median", ratio.alias("ratio")
    )
