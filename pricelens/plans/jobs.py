"""Whole jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables
(``price_observations.parquet``, ``product_catalogue.parquet``, ...) and
returns a lazy DataFrame; nothing is collected to the driver.  Jobs that parse
result pages take ``partitions``, over which the pages are dealt out first; that
pays off where the table is a few files that Spark can't split.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import analytics, catalog, comparisons, history, identity, insights, listings, models, quality, reports, sketches, staging
from pricelens.plans.incremental import withdraw_observations
from pricelens.plans.store import AppendTable
from pricelens.schemas import LISTING_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from pricelens.session import work_dir
from pricelens.sources import csv, tables
from pricelens.sources.tables import read_observations, read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir)


def _hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_history(_obs(spark, tables_dir))


# -- staging ---------------------------------------------------------------


def stage_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging.stage_products(_obs(spark, tables_dir))
    staged.createOrReplaceTempView("stg_products")
    return staged


def observation_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.observation_time(_obs(spark, tables_dir))


def discount_pct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.discount_table(_obs(spark, tables_dir))


# -- history ---------------------------------------------------------------


def daily_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_prices(_obs(spark, tables_dir))


def prev_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.prev_price(_obs(spark, tables_dir))


def price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change(_obs(spark, tables_dir))


def price_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_trend(_obs(spark, tables_dir))


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hist(spark, tables_dir)


def price_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_drops(_hist(spark, tables_dir))


# -- dashboard reports -----------------------------------------------------


def product_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_catalog(_obs(spark, tables_dir))


def product_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_names(_obs(spark, tables_dir))


def total_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_products(_obs(spark, tables_dir))


def price_drop_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_drop_count(_hist(spark, tables_dir))


def avg_price_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_price_drop(_hist(spark, tables_dir))


def category_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_count(_obs(spark, tables_dir))


def category_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_stats(_hist(spark, tables_dir))


def products_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.products_per_category(_obs(spark, tables_dir))


def price_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_range(_obs(spark, tables_dir))


def dashboard_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_kpis(_hist(spark, tables_dir))


def select_products_job(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    obs = _obs(spark, tables_dir)
    hist = history.price_history(obs)
    if names is None:
        return reports.select_default_products(hist, obs)
    return reports.select_products(hist, names)


def price_series_job(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    return reports.price_series(select_products_job(spark, tables_dir, names))


def top_price_drops_job(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    return reports.top_price_drops(_hist(spark, tables_dir), k)


def default_products_job(spark: SparkSession, tables_dir: str, n: int = reports.DEFAULT_SELECTION) -> DataFrame:
    return reports.default_products(_obs(spark, tables_dir), n)


def deepest_discounts_job(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    return reports.deepest_discounts(staging.stage_products(_obs(spark, tables_dir)), k)


def latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_prices(_hist(spark, tables_dir))


def daily_trend_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trend_summary(_hist(spark, tables_dir))


# -- data quality ----------------------------------------------------------


def validate_observations_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine bad and repeated rows; store accepted and quarantined rows.

    One write, partitioned by outcome, stores both tables under ``output_dir``
    (a fresh folder below the session's checkpoint folder by default):
    ``outcome=clean_observations`` and ``outcome=quarantined_observations``.
    The stored clean rows carry a ``reason`` column that is always NULL;
    ``read_validated`` returns each table with its own columns.  The
    quarantine is read back.
    """
    out = output_dir or work_dir(spark, "validated")
    quality.validation_outcomes(_obs(spark, tables_dir)).write.partitionBy("outcome").parquet(out)
    return read_validated(spark, out, quality.QUARANTINED)


def read_validated(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    """One table written by ``validate_observations_job``: clean rows have nine columns, quarantined ten."""
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])
    df = spark.read.schema(schema).parquet(output_dir).where(F.col("outcome") == outcome)
    extra = [] if outcome == quality.CLEAN else ["reason"]
    return df.select(*OBSERVATION_COLUMNS, *extra)


def duplicate_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_observations(_obs(spark, tables_dir))


def dedupe_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_observations(_obs(spark, tables_dir))


def id_name_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.id_name_conflicts(_obs(spark, tables_dir))


def shared_name_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_name_ids(_obs(spark, tables_dir))


def missing_observation_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_observation_days(_obs(spark, tables_dir))


def source_daily_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_daily_coverage(_obs(spark, tables_dir))


def category_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_backfill(_obs(spark, tables_dir))


# -- per-product analytics -------------------------------------------------


def product_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_summary(_hist(spark, tables_dir))


def all_time_lows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.all_time_lows(_hist(spark, tables_dir))


def drop_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.drop_streaks(_hist(spark, tables_dir))


def price_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_volatility(_hist(spark, tables_dir))


def category_daily_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_daily_prices(_hist(spark, tables_dir))


def weekly_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_prices(_obs(spark, tables_dir))


def filled_daily_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.filled_daily_prices(_obs(spark, tables_dir))


# -- catalogue -------------------------------------------------------------


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalogue")


def derive_product_id_job(spark: SparkSession, tables_dir: str, modulus: int = catalog.DEFAULT_ID_MODULUS) -> DataFrame:
    return catalog.derive_product_id(_catalogue(spark, tables_dir), modulus)


def product_id_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_id_collisions(_catalogue(spark, tables_dir))


def catalog_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_calendar(_catalogue(spark, tables_dir))


def unobserved_catalogue_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unobserved_catalogue_items(_catalogue(spark, tables_dir), _obs(spark, tables_dir))


# -- listing extraction ----------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def _parsed(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.split_pages(_pages(spark, tables_dir), partitions)


def search_frontier_job(spark: SparkSession, tables_dir: str, base_url: str = listings.DEFAULT_BASE_URL) -> DataFrame:
    return listings.search_frontier(read_table(spark, tables_dir, "search_terms"), base_url)


def product_cards_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.product_cards(_parsed(spark, tables_dir, partitions))


def listing_title_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.listing_fields(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "title")


def listing_id_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.listing_fields(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "asin")


def listing_price_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.listing_fields(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "price")


def listing_rating_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.listing_fields(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "rating")


def listing_review_count_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.listing_fields(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "review_count")


def valid_listings_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return listings.valid_listings(_parsed(spark, tables_dir, partitions)).select(
        "page_id", "card_pos", "asin", "title", "price", "rating", "review_count"
    )


def stamp_listings_job(spark: SparkSession, tables_dir: str, source: str = listings.DEFAULT_SOURCE, partitions: int | None = None) -> DataFrame:
    return listings.stamp_listings(_parsed(spark, tables_dir, partitions), source)


def extraction_errors_job(spark: SparkSession, tables_dir: str, extracted: str | None = None) -> DataFrame:
    """The pages that give no listings because they could not be processed.

    Pages without html are found in the pages table.  Whether the html of
    another page can be parsed shows when its listings are extracted: with
    ``extracted``, the folder that ``extract_listings_job`` wrote, the pages
    that failed there are reported too.  No page is parsed for this.
    """
    if extracted:
        return spark.read.schema("page_id long, error string").parquet(os.path.join(extracted, "errors"))
    return listings.pages_without_html(_pages(spark, tables_dir))


def search_term_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    return listings.search_term_yield(read_table(spark, tables_dir, "search_terms"), pages, listings.split_pages(pages))


def listing_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.listing_price_history(listings.stamp_listings(_parsed(spark, tables_dir)))


# -- CSV exports and raw tables --------------------------------------------


def load_observations_csv_job(
    spark: SparkSession, csv_path: str, table: str, location: str, file_column: str | None = None
) -> DataFrame:
    """Load CSV exports into the raw table, replacing it; quarantine bad lines.

    Each run parses the lines once into ``<location>_load/run=<id>``: those in
    ``outcome=loaded`` and, with their reason, those in ``outcome=rejected``.
    The table is then replaced with the nine columns of the loaded lines, and
    what the run stored and rejected is added to ``load_reports``.  Earlier
    runs' folders are kept.  Returns the loaded lines with their file and line
    number.
    """
    run = f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(f"{location}_load", run)
    checked = csv.check_observation_lines(csv.read_csv_lines(spark, csv_path, file_column, line_ends=True))
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    checked = spark.read.schema(f"{CHECKED_COLUMNS}, outcome string").parquet(folder)
    loaded = csv.loaded_lines(checked.where("outcome = 'loaded'"))
    stored = tables.replace_table(loaded.select(*OBSERVATION_COLUMNS), table, location)
    report = stored.select(F.lit(table).alias("table_name"), F.col("row_count").alias("stored_rows"))
    rejected = checked.where("outcome = 'rejected'").agg(F.count(F.lit(1)).alias("rejected_lines"))
    report.crossJoin(rejected).write.parquet(os.path.join(f"{location}_reports", run))
    return loaded


#: The columns of checked lines.
CHECKED_COLUMNS = "file_name string, line_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA) + ", reason string"


def load_reports(spark: SparkSession, location: str) -> DataFrame:
    """``run, table_name, stored_rows, rejected_lines`` of each load into the table at ``location``."""
    return spark.read.parquet(f"{location}_reports").select("run", "table_name", "stored_rows", "rejected_lines")


def csv_scan_job(spark: SparkSession, csv_path: str, file_column: str | None = None) -> DataFrame:
    """Lenient read of CSV exports: nine-field lines, unreadable numbers as NULL."""
    return csv.scan_observation_lines(csv.read_csv_lines(spark, csv_path, file_column, line_ends=True))


def csv_sink_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw observations as a headed CSV folder and read it back."""
    out = output_dir or work_dir(spark, "observations-csv")
    csv.csv_sink(_obs(spark, tables_dir), out)
    return csv.csv_scan(spark, out)


def replace_table_job(spark: SparkSession, tables_dir: str, table: str = "raw_products", location: str | None = None) -> DataFrame:
    """Full refresh of the raw table from the observations; returns the stored count.

    The table lives in the warehouse folder unless ``location`` is given, so
    that ``tables.register_table`` finds it in a later session.
    """
    loc = location or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"{table}_refreshes")
    return tables.replace_table(_obs(spark, tables_dir), table, loc)


def table_scan_job(spark: SparkSession, tables_dir: str, table: str = "raw_products") -> DataFrame:
    """Register the observations as the raw table and read it back by name."""
    tables.conform_observations(read_table(spark, tables_dir, "price_observations")).createOrReplaceTempView(table)
    return tables.table_scan(spark, table)


def publish_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _obs(spark, tables_dir)
    return tables.publish_views(obs, staging.stage_products(obs), history.price_history(obs))


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the table as it is stored, so that a wrong column list shows."""
    return tables.load_audit(read_table(spark, tables_dir, "price_observations"))


def preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return tables.preview(_obs(spark, tables_dir), n)


# -- sketches, identity groups and models -----------------------------------


def approx_products_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_products_per_category(_obs(spark, tables_dir))


def approx_daily_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_products(_obs(spark, tables_dir))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(_obs(spark, tables_dir))


def approx_busiest_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_busiest_products(_obs(spark, tables_dir))


def product_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_groups(_obs(spark, tables_dir))


def category_from_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.category_from_name(_obs(spark, tables_dir))


def price_drop_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_drop_forecast(_hist(spark, tables_dir))


# -- whole jobs --------------------------------------------------------------


def build_price_models_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Raw table to staged observations to a stored price history, read back.

    Publishes the staged rows as ``stg_products`` and replaces the stored
    ``product_price_history`` table at ``location``.
    """
    loc = location or work_dir(spark, "product_price_history")
    obs = _obs(spark, tables_dir)
    staged = staging.stage_products(obs)
    staged.createOrReplaceTempView("stg_products")
    tables.replace_table(history.price_history(staged), "product_price_history", loc).collect()
    return spark.table("product_price_history")


def extract_listings_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source: str = listings.DEFAULT_SOURCE, partitions: int | None = None
) -> DataFrame:
    """Scrape job over stored pages: listings CSV, error rows, failing pages skipped.

    Pages are parsed once into ``<output>/parsed``; listings are written as a
    headed CSV folder under the listing schema and errors as their own folder.
    Returns the listings with the page and card they came from.
    """
    out = output_dir or work_dir(spark, "listings")
    _parsed(spark, tables_dir, partitions).write.parquet(os.path.join(out, "parsed"))
    parsed = spark.read.parquet(os.path.join(out, "parsed"))
    stamped = listings.stamp_listings(parsed, source)
    csv.csv_sink(stamped.select(*LISTING_SCHEMA.fieldNames()), os.path.join(out, "listings_csv"))
    listings.errors_of(parsed).write.parquet(os.path.join(out, "errors"))
    return stamped


def listing_observations_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, source: str = listings.DEFAULT_SOURCE
) -> DataFrame:
    """Add the listings of all result pages to the raw observations and rebuild the price history.

    The raw table is stored in ``<root>/observations`` and the history over it
    in ``<root>/history``.  Returns the rows that the listings added.
    """
    root = root or work_dir(spark, "listing-observations")
    table = AppendTable(spark, os.path.join(root, "observations"), OBSERVATION_SCHEMA)
    table.append(_obs(spark, tables_dir), "observations")
    parsed = listings.split_pages(_pages(spark, tables_dir))
    table.append(listings.listing_observations(listings.stamp_listings(parsed, source)), "listings")
    history.price_history(table.read()).write.parquet(tables.new_refresh(os.path.join(root, "history")))
    return table.read("listings")


def refresh_price_history_job(
    spark: SparkSession, tables_dir: str, csv_path: str, root: str, source: str = listings.DEFAULT_SOURCE, file_column: str | None = None
) -> DataFrame:
    """Rebuild the stored price history from all raw inputs: CSV exports and stored result pages.

    The raw observations table is replaced with the loaded lines and the
    listings, repeats included, and the history over it is stored.  Rejected
    lines are kept under ``<root>/csv_load`` and failing pages under
    ``<root>/listings``; neither stops the run.  Returns the stored history.
    """
    loaded = load_observations_csv_job(spark, csv_path, "csv_products", os.path.join(root, "csv"), file_column)
    stamped = extract_listings_job(spark, tables_dir, tables.new_refresh(os.path.join(root, "listings")), source)
    raw = loaded.select(*OBSERVATION_COLUMNS).unionByName(listings.listing_observations(stamped))
    tables.replace_table(raw, "raw_products", os.path.join(root, "raw_products"))
    tables.replace_table(history.price_history(spark.table("raw_products")), "product_price_history", os.path.join(root, "product_price_history"))
    return spark.table("product_price_history")


def withdraw_observations_job(
    spark: SparkSession, tables_dir: str, source: str = "mock_store", first_date: str = "2026-04-06", last_date: str = "2026-04-12", root: str | None = None
) -> DataFrame:
    """Store the raw observations and their history, then withdraw one store's delivery from both."""
    root = root or work_dir(spark, "withdrawal")
    raw, models = (("withdrawal_raw", os.path.join(root, "raw")), ("withdrawal_history", os.path.join(root, "history")))
    tables.replace_table(_obs(spark, tables_dir), *raw)
    tables.replace_table(history.price_history(spark.table(raw[0])), *models)
    return withdraw_observations(spark, raw, models, source, first_date, last_date)


def discount_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.discount_check(_obs(spark, tables_dir))


def category_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.category_price_index(_obs(spark, tables_dir))


def listing_price_comparison_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    return comparisons.listing_price_comparison(listings.stamp_listings(_parsed(spark, tables_dir, partitions)), _obs(spark, tables_dir))


def crawl_backlog_job(spark: SparkSession, tables_dir: str, base_url: str = listings.DEFAULT_BASE_URL) -> DataFrame:
    return listings.crawl_backlog(read_table(spark, tables_dir, "search_terms"), _pages(spark, tables_dir), base_url)


def product_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.product_versions(_obs(spark, tables_dir))


def best_value_products_job(spark: SparkSession, tables_dir: str, days: int = insights.CURRENT_DAYS) -> DataFrame:
    return insights.best_value_products(_obs(spark, tables_dir), days)


def price_drop_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_drop_response(_obs(spark, tables_dir))


def enrich_listings_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    stamped = listings.stamp_listings(_parsed(spark, tables_dir, partitions))
    return insights.enrich_listings(stamped, read_table(spark, tables_dir, "product_catalogue"))


def search_rank_history_job(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Search ranks by day; the cards' places and ids are stored first, so that pages are parsed once."""
    path = work_dir(spark, "ranked-cards")
    listings.product_cards(_parsed(spark, tables_dir, partitions)).select("page_id", "card_pos", "data_asin").write.parquet(path)
    return insights.search_rank_history(_pages(spark, tables_dir), spark.read.parquet(path))


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Everything one dashboard render shows, from one stored history snapshot."""
    loc = location or work_dir(spark, "dashboard-history")
    obs = _obs(spark, tables_dir)
    history.price_history(obs).write.parquet(loc)
    return reports.dashboard_snapshot(spark.read.parquet(loc))


def top_drops_report_job(spark: SparkSession, tables_dir: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    """The top drops table as the dashboard shows it: labelled, amounts rounded half to even."""
    return reports.top_drops_report(_hist(spark, tables_dir), k)


def category_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category table as the dashboard shows it, under its column labels."""
    return reports.category_report(_hist(spark, tables_dir))


def source_price_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.source_price_spread(_obs(spark, tables_dir))


def price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_outliers(_obs(spark, tables_dir))
