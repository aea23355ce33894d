"""Structured Streaming jobs: observations and result pages as they arrive.

Sources are folders of Parquet files, consumed in arrival order.  Every sink
is a ``foreachBatch`` that stores the micro-batch under its number, so a
restart from the checkpoint repeats a batch without double counting.

A streaming aggregation forgets days that are long past and can't see an id's
previous day.  The stored daily sums are the state instead: a row counts for
its day however late it arrives, and the rows after it are corrected.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import listings, reports
from pricelens.plans.store import AppendTable, HistoryStore
from pricelens.schemas import DAILY_KEY, OBSERVATION_SCHEMA
from pricelens.sources.tables import conform_observations

ALERT_COLUMNS = ["product_id", "product_name", "category", "price_date", "prev_price", "avg_price", "price_change"]


def _files(spark: SparkSession, schema, folder: str, files_per_trigger: int | None) -> DataFrame:
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(folder)


def observation_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw observations arriving as Parquet files in ``folder``.

    A micro-batch takes all files that have arrived, or ``files_per_trigger``.
    """
    return conform_observations(_files(spark, OBSERVATION_SCHEMA, folder, files_per_trigger))


def _run(df: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_prices(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily roll-up current; late rows join their day whenever they arrive."""
    store = HistoryStore(spark, os.path.join(root, "daily"))
    _run(observation_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), lambda batch, epoch: store.apply(batch, f"epoch-{epoch}"))
    return store.daily_prices()


def stream_price_history(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the price history current, correcting later rows when late rows arrive."""
    store = HistoryStore(spark, os.path.join(root, "history"))
    _run(observation_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), lambda batch, epoch: store.apply(batch, f"epoch-{epoch}"))
    return store.history()


def _alert_changes(store: HistoryStore, batch_id: str) -> DataFrame:
    """Raise or withdraw events for the price drops that the latest batch changed."""
    changed = store.drops_since(batch_id).where(~F.col("now").eqNullSafe(F.col("before")))
    action = F.when(F.col("now").isNull(), F.lit("withdraw")).otherwise(F.lit("raise"))
    return changed.select(*DAILY_KEY, "now.*", action.alias("action"))


ALERT_EVENT_SCHEMA = (
    "product_id string, product_name string, category string, price_date date, prev_price double, "
    "avg_price double, price_change double, action string, version long"
)


def stream_drop_alerts(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raise drop alerts as they become known and withdraw those late rows invalidate.

    Returns the standing alerts: each key's latest event, where it is a raise.
    """
    store = HistoryStore(spark, os.path.join(root, "history"))
    events = AppendTable(spark, os.path.join(root, "alerts"), T.StructType.fromDDL(ALERT_EVENT_SCHEMA))

    def handle(batch: DataFrame, epoch: int) -> None:
        store.apply(batch, f"epoch-{epoch}")
        # Also after a restart that finds the history merged already: the alerts may not have been stored.
        changes = _alert_changes(store, f"epoch-{epoch}").withColumn("version", F.lit(epoch).cast("long"))
        events.append(changes, f"epoch-{epoch}")

    _run(observation_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), handle)
    latest = events.read().groupBy(*DAILY_KEY).agg(F.max_by(F.struct("action", *ALERT_COLUMNS[4:]), "version").alias("e"))
    standing = latest.filter(F.col("e.action") == "raise")
    return standing.select(*DAILY_KEY, *[F.col(f"e.{c}").alias(c) for c in ALERT_COLUMNS[4:]])


KPI_SCHEMA = "total_products long, price_drop_count long, avg_price_drop double, category_count long, version long"


def stream_dashboard_kpis(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the four headline figures current; returns the figures after the last batch.

    The figures of every micro-batch are stored.  They follow from two small
    tables: by how much each batch changed the number and the sum of the price
    drops, and the name and category pairs seen so far.
    """
    store = HistoryStore(spark, os.path.join(root, "history"))
    drops = AppendTable(spark, os.path.join(root, "drops"), T.StructType.fromDDL("drops long, change_sum double"))
    pairs = AppendTable(spark, os.path.join(root, "pairs"), T.StructType.fromDDL("product_name string, category string"))
    figures = AppendTable(spark, os.path.join(root, "kpis"), T.StructType.fromDDL(KPI_SCHEMA))

    def handle(batch: DataFrame, epoch: int) -> None:
        name, version = f"epoch-{epoch}", F.lit(epoch).cast("long").alias("version")
        store.apply(batch, name)
        now, before = F.col("now.price_change"), F.col("before.price_change")
        total = F.coalesce(F.sum(now), F.lit(0.0)) - F.coalesce(F.sum(before), F.lit(0.0))
        drops.append(store.drops_since(name).agg((F.count(now) - F.count(before)).alias("drops"), total.alias("change_sum")), name)
        pairs.append(store.sums.read(name).select("product_name", "category").subtract(pairs.read()), name)
        figures.append(reports.headline_figures(pairs.read(), drops.read()).select("*", version), name)

    _run(observation_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), handle)
    last = figures.read().agg(F.max_by(F.struct("total_products", "price_drop_count", "avg_price_drop", "category_count"), "version").alias("k"))
    return last.select("k.*")


def page_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    schema = "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string"
    return _files(spark, schema, folder, files_per_trigger)


def _parse_once(spark: SparkSession, root: str) -> Callable[[DataFrame, int], DataFrame]:
    """A step that stores the parse of a micro-batch of pages and its failing pages, and returns the parse.

    The pages of the few files in a micro-batch are dealt over all cores.
    """
    parsed = AppendTable(spark, os.path.join(root, "parsed"), listings.PARSED_SCHEMA)
    errors = AppendTable(spark, os.path.join(root, "errors"), T.StructType.fromDDL("page_id long, error string"))

    def parse(batch: DataFrame, epoch: int) -> DataFrame:
        parsed.append(listings.split_pages(batch, spark.sparkContext.defaultParallelism), f"epoch-{epoch}")
        own = parsed.read(f"epoch-{epoch}")
        errors.append(listings.errors_of(own), f"epoch-{epoch}")
        return own

    return parse


def stream_listing_extraction(
    spark: SparkSession, source: str, root: str, store_name: str = listings.DEFAULT_SOURCE, files_per_trigger: int | None = None
) -> DataFrame:
    """Extract listings from result pages as they are stored; errors are kept apart in the table ``errors``."""
    parse = _parse_once(spark, root)
    _run(page_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), lambda batch, epoch: parse(batch, epoch))
    return listings.stamp_listings(AppendTable(spark, os.path.join(root, "parsed"), listings.PARSED_SCHEMA).read(), store_name)


def stream_listing_observations(
    spark: SparkSession, observations: AppendTable, source: str, root: str, store_name: str = listings.DEFAULT_SOURCE, files_per_trigger: int | None = None
) -> DataFrame:
    """Add the listings of arriving result pages to the raw ``observations``, which keep their other rows.

    Failing pages are kept in the table ``errors`` below ``root``.  Returns the
    raw observations after the last page.
    """
    parse = _parse_once(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        stamped = listings.stamp_listings(parse(batch, epoch), store_name)
        observations.append(listings.listing_observations(stamped), f"pages-{epoch}")

    _run(page_stream(spark, source, files_per_trigger), os.path.join(root, "checkpoint"), handle)
    return observations.read()
