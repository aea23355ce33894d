"""Jobs that stop between two commits, and input that doesn't follow the rules."""

import datetime as dt
import os

import pytest

from pricelens.plans import jobs
from pricelens.plans.store import AppendTable, HistoryStore
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.sources import tables
from pricelens.streaming import jobs as streams

TIME = "2024-01-0{} 10:00:00"


def _row(product, price, day, time=TIME):
    return (product, "Lamp", "Home", price, 20.0, 4.0, 3, time.format(day), "store")


def _observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


@pytest.mark.parametrize("stream", [streams.stream_drop_alerts, streams.stream_dashboard_kpis])
def test_stop_after_the_history_commit_loses_nothing(spark, tmp_path, stream):
    source, root = str(tmp_path / "in"), str(tmp_path / "store")
    batch = _observations(spark, [_row("A", 10.0, 1), _row("A", 8.0, 2)])
    batch.coalesce(1).write.parquet(source)
    whole = stream(spark, source, str(tmp_path / "whole")).collect()
    HistoryStore(spark, os.path.join(root, "history")).apply(batch, "epoch-0")  # as far as the stopped run came
    assert whole and stream(spark, source, root).collect() == whole


def test_listing_stream_can_run_again(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "store")
    page = "SELECT {0}L AS page_id, 1L AS term_id, 'lamp' AS search_term, 1 AS page_no, 'u' AS url, timestamp_ntz'2024-01-01 00:00:00' AS fetched_at, CAST(NULL AS STRING) AS html"
    for i in range(2):
        spark.sql(page.format(i)).write.mode("append").parquet(source)
        streams.stream_listing_extraction(spark, source, root).collect()
    assert {r.page_id for r in spark.read.parquet(os.path.join(root, "errors")).collect()} == {0, 1}


def test_validation_of_clean_and_bad_tables(spark, tmp_path):
    def quarantined(name, rows):
        folder = str(tmp_path / name)
        _observations(spark, rows).write.parquet(os.path.join(folder, "price_observations.parquet"))
        return sorted(r.reason for r in jobs.validate_observations_job(spark, folder).collect())

    assert quarantined("clean", [_row("A", 10.0, 1)]) == []
    assert quarantined("empty", []) == []
    assert quarantined("bad", [_row(" ", 10.0, 1), _row("B", 10.0, 1, TIME + "\n")]) == ["bad_time", "bad_value"]


def test_overlapping_runs_of_a_batch_store_it_once(spark, tmp_path):
    table, late = (AppendTable(spark, str(tmp_path / "t"), OBSERVATION_SCHEMA) for _ in range(2))
    rows = _observations(spark, [_row("A", 10.0, 1), _row("B", 8.0, 2)])
    late.holds = lambda batch_id: False  # has looked before the other run was done
    assert table.append(rows, "batch") and late.append(rows, "batch")
    assert table.read().count() == 2 and not table.append(rows, "batch")


def test_arriving_pages_add_to_the_raw_observations(spark, tmp_path):
    # Made-up result pages: one with two cards, one without html and one without cards.
    card = '<div data-component-type="s-search-result" data-asin="{0}"><h2 class="a-size-mini"><a>Lamp {0}</a></h2></div>'
    pages = [(1, card.format("X1") + card.format("X2")), (2, None), (3, "<p>Sorry</p>"), (4, card.format("X1"))]
    schema = "page_id long, term_id long, search_term string, page_no int, url string, fetched_at timestamp_ntz, html string"
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    observations = AppendTable(spark, str(tmp_path / "raw"), OBSERVATION_SCHEMA)
    observations.append(_observations(spark, [_row("A", 10.0, 1)]), "first load")
    for page_id, html in pages:
        time = dt.datetime(2024, 1, page_id, 8)
        spark.createDataFrame([(page_id, 1, "lamp", 1, "u", time, html)], schema).coalesce(1).write.mode("append").parquet(source)
        rows = streams.stream_listing_observations(spark, observations, source, root, "market", files_per_trigger=1).collect()
    found = sorted((r.product_id, r.product_name, r.scraped_at, r.source) for r in rows if r.source == "market")
    assert found == [("X1", "Lamp X1", "2024-01-01 08:00:00.000000", "market"), ("X1", "Lamp X1", "2024-01-04 08:00:00.000000", "market"), ("X2", "Lamp X2", "2024-01-01 08:00:00.000000", "market")]
    assert len(rows) == 4 and [r.page_id for r in spark.read.parquet(os.path.join(root, "errors")).collect()] == [2]


def test_replaced_table_is_found_again_at_its_fixed_place(spark, small_dir, tmp_path):
    place = str(tmp_path / "warehouse")
    stored = jobs.replace_table_job(spark, small_dir, "fixed_place", place).first().row_count
    spark.sql("DROP TABLE fixed_place")  # as in a session whose catalogue does not know the table
    assert tables.register_table(spark, "fixed_place", place) and spark.table("fixed_place").count() == stored
