"""Raw tables by name: refreshes under readers, scans, views and audits of hand-made rows."""

import datetime as dt
import os
import threading

import pytest

from pricelens.operators import history
from pricelens.plans import jobs
from pricelens.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from pricelens.sources import tables

# Made-up observations: two products, one of them seen twice a day and once without a category.
ROWS = [
    ("A", "Lamp", "Home", 10.0, 20.0, 4.0, 3, "2024-01-01 10:00:00", "shop"),
    ("A", "Lamp", "Home", 12.0, 20.0, 4.0, 3, "2024-01-01 12:00:00", "shop"),
    ("A", "Lamp", "Home", 8.125, 20.0, None, 3, "2024-01-03 10:00:00", "shop"),
    ("B", "Desk", None, 100.0, None, 5.0, None, "2024-01-01 10:00:00", "mall"),
    ("B", "Desk", None, 100.0, None, 5.0, None, "2024-01-01 10:00:00", "mall"),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(ROWS, OBSERVATION_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "price_observations.parquet"))
    return str(tmp_path)


def test_a_table_can_be_read_by_name_during_refreshes(spark, tmp_path):
    table, place = "refreshed_under_readers", str(tmp_path / "it's here")
    first = spark.createDataFrame(ROWS, OBSERVATION_SCHEMA)
    tables.replace_table(first, table, place)
    seen, failed, stop = set(), [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                seen.add(spark.table(table).count())
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in (1, 3, 2, 5, 4):
        assert tables.replace_table(first.limit(n), table, place).first().row_count == n
    stop.set()
    reader.join()
    assert not failed and seen <= {1, 2, 3, 4, 5}
    assert len(os.listdir(place)) == 6
    spark.sql(f"DROP TABLE {table}")


def test_a_refresh_may_change_columns_and_replaces_views(spark, tmp_path):
    table, place = "changing_columns", str(tmp_path / "t")
    df = spark.createDataFrame(ROWS, OBSERVATION_SCHEMA)
    tables.replace_table(df, table, place)
    df.limit(1).createOrReplaceTempView(table)
    assert tables.replace_table(df, table, place).first().row_count == 5
    assert tables.replace_table(df.select("price", "source").limit(2), table, place).first().row_count == 2
    assert spark.table(table).columns == ["price", "source"]
    spark.sql(f"DROP TABLE {table}")


def test_managed_tables_are_not_dropped(spark, tmp_path):
    spark.range(3).write.mode("overwrite").saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="managed"):
        tables.replace_table(spark.range(2), "managed_numbers", str(tmp_path / "t"))
    assert spark.table("managed_numbers").count() == 3
    spark.sql("DROP TABLE managed_numbers")


def test_scan_by_name(spark, folder):
    scanned = jobs.table_scan_job(spark, folder, "scanned_products")
    assert scanned.schema.names == OBSERVATION_COLUMNS and sorted(map(tuple, scanned.collect()), key=str) == sorted(ROWS, key=str)
    assert tables.table_scan(spark, "scanned_products").where("product_id = 'A'").count() == 3


def test_published_views_answer_sql(spark, folder):
    counts = {r.view_name: r.row_count for r in jobs.publish_views_job(spark, folder).collect()}
    assert counts == {"raw_products": 5, "stg_products": 5, "product_price_history": 3}
    drops = spark.sql("SELECT product_id, price_change FROM product_price_history WHERE price_trend = 'PRICE_DROP'").collect()
    assert [(r.product_id, round(r.price_change, 3)) for r in drops] == [("A", -2.875)]
    assert spark.sql("SELECT count(*) FROM raw_products WHERE category IS NULL").first()[0] == 2


def test_audit_and_preview(spark, folder):
    assert [tuple(r) for r in jobs.load_audit_job(spark, folder).collect()] == [(5, OBSERVATION_COLUMNS)]
    assert [tuple(r) for r in jobs.preview_job(spark, folder, 2).collect()] == ROWS[:2]
    first = tables.preview(spark.createDataFrame(ROWS, OBSERVATION_SCHEMA), 1, order_by=["price"]).first()
    assert first.price == 8.125 and jobs.preview_job(spark, folder, 99).count() == 5


def test_labelled_reports(spark, folder):
    drops = jobs.top_drops_report_job(spark, folder)
    assert drops.columns == ["Product", "Date", "Current Price", "Price Drop"]
    assert [tuple(r) for r in drops.collect()] == [("Lamp", dt.date(2024, 1, 3), 8.12, -2.88)]  # halves go to the even digit
    categories = jobs.category_report_job(spark, folder)
    assert categories.columns == ["Category", "Avg Price", "Lowest", "Highest", "Products"]
    assert sorted(map(tuple, categories.collect()), key=str) == [("Home", 9.5625, 8.125, 12.0, 1), (None, 100.0, 100.0, 100.0, 1)]


def test_stored_models(spark, folder, tmp_path):
    stored = jobs.build_price_models_job(spark, folder, str(tmp_path / "models"))
    expected = history.price_history(spark.createDataFrame(ROWS, OBSERVATION_SCHEMA))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert spark.table("product_price_history").count() == 3 and spark.table("stg_products").count() == 5
    spark.sql("DROP TABLE product_price_history")


def test_dashboard_snapshot_holds_every_part(spark, folder, tmp_path):
    rows = jobs.dashboard_snapshot_job(spark, folder, str(tmp_path / "snapshot")).collect()
    parts = {name: [r for r in rows if r.section == name] for name in ("kpi", "series", "top_drops", "category")}
    assert sum(map(len, parts.values())) == len(rows)
    assert {r.metric: r.value for r in parts["kpi"]} == {"total_products": 2, "price_drop_count": 1, "avg_price_drop": 2.875, "category_count": 2}
    assert [(r.product_id, r.price_date.day, r.value) for r in parts["series"]] == [("B", 1, 100.0), ("A", 1, 11.0), ("A", 3, 8.125)]
    assert {(r.position, r.product_name, r.metric, r.value) for r in parts["top_drops"]} == {(1, "Lamp", "avg_price", 8.125), (1, "Lamp", "price_change", -2.875)}
    assert {(r.category, r.metric, r.value) for r in parts["category"]} >= {("Home", "highest_price", 12.0), (None, "product_count", 1.0)}
