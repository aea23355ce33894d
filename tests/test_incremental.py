import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pricelens.operators import history, reports
from pricelens.plans import incremental
from pricelens.plans.store import AppendTable, HistoryStore
from pricelens.schemas import OBSERVATION_SCHEMA
from pricelens.streaming import jobs as streams


def row(pid, price, ts, name="n", cat="c"):
    return (pid, name, cat, price, 10.0, 4.0, 1, ts, "s")


# Made-up arrivals: the third batch brings late rows that change earlier days.
BATCHES = [
    [row("A", 10.0, "2024-01-01 10:00:00"), row("A", 9.0, "2024-01-02 10:00:00"), row("B", 5.0, "2024-01-01 09:00:00")],
    [row("A", 8.0, "2024-01-04 10:00:00"), row("B", 6.0, "2024-01-03 09:00:00"), row("B", 6.0, "2024-01-03 09:00:00")],
    [row("A", 11.0, "2024-01-02 23:00:00"), row("A", 7.0, "2024-01-03 10:00:00"), row("C", None, "2024-01-01 00:00:00", cat=None)],
]


def frames(spark):
    return [spark.createDataFrame(b, OBSERVATION_SCHEMA) for b in BATCHES]


def full_history(spark):
    dfs = frames(spark)
    allrows = dfs[0].unionByName(dfs[1]).unionByName(dfs[2])
    return history.price_history(allrows), allrows


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_merges_late_rows_once(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    dfs = frames(spark)
    for k, df in enumerate(dfs):
        incremental.merge_increment(store, df, f"b{k}")
    assert not incremental.merge_increment(store, dfs[2], "b2")
    expected, _ = full_history(spark)
    assert same(store.history(), expected)
    a = {r.price_date.day: (r.avg_price, r.price_trend) for r in store.history().filter("product_id = 'A'").collect()}
    assert a == {1: (10.0, "NO_CHANGE"), 2: (10.0, "NO_CHANGE"), 3: (7.0, "PRICE_DROP"), 4: (8.0, "PRICE_INCREASE")}


def test_store_ignores_an_unfinished_batch_and_resumes(spark, tmp_path):
    root = str(tmp_path / "store")
    batches = [(f"b{k}", df) for k, df in enumerate(frames(spark))]
    assert incremental.build_incrementally(HistoryStore(spark, root), batches, stop_after=1) == ["b0"]
    batches[1][1].write.parquet(os.path.join(root, ".spark-staging-stopped", "batch_id=b1"))  # prepared but never moved into place
    assert incremental.build_incrementally(HistoryStore(spark, root), batches) == ["b1", "b2"]
    expected, _ = full_history(spark)
    assert same(HistoryStore(spark, root).history(), expected)


def test_append_table_exactly_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "raw"), OBSERVATION_SCHEMA)
    dfs = frames(spark)
    assert incremental.append_batch(table, dfs[0], "x")
    assert not incremental.append_batch(table, dfs[0], "x")
    assert incremental.append_batch(table, dfs[1], "y")
    assert same(table.read(), dfs[0].unionByName(dfs[1]))


def test_different_batches_may_overlap(spark, tmp_path):
    dfs = [spark.range(k, k + 3).select(F.lit(f"P{k}").alias("product_id"), "id") for k in range(6)]
    table = AppendTable(spark, str(tmp_path / "t"), dfs[0].schema)
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(lambda k: table.append(dfs[k], f"0{k}"), range(6)))
    assert sorted(map(tuple, table.read().collect())) == [(f"P{k}", i) for k in range(6) for i in range(k, k + 3)]
    assert table.read("03").count() == 3 and not table.append(dfs[3], "03") and table.append(dfs[3], "3")


def test_empty_batches_change_nothing(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    assert store.history().count() == 0
    first = frames(spark)[0]
    store.apply(first.limit(0), "empty")
    assert store.history().count() == 0
    store.apply(first, "b0")
    store.apply(first.limit(0), "empty")
    assert same(store.history(), history.price_history(first))


def write_arrivals(spark, folder, batches):
    for b in batches:
        spark.createDataFrame(b, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_streams_match_batch_and_restart(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    write_arrivals(spark, src, BATCHES[:2])
    root = str(tmp_path / "hist")
    streams.stream_price_history(spark, src, root, files_per_trigger=1)
    write_arrivals(spark, src, BATCHES[2:])
    got = streams.stream_price_history(spark, src, root, files_per_trigger=1)
    expected, allrows = full_history(spark)
    assert same(got, expected)
    daily = streams.stream_daily_prices(spark, src, str(tmp_path / "daily"), files_per_trigger=1)
    assert same(daily, history.daily_prices(allrows))
    kpis = streams.stream_dashboard_kpis(spark, src, str(tmp_path / "kpis"), files_per_trigger=1)
    assert same(kpis, reports.dashboard_kpis(expected))


def test_drop_alert_is_withdrawn(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    # A drop on day 2 is raised, then a late row on day 2 lifts the mean back to 10.
    write_arrivals(spark, src, [[row("A", 10.0, "2024-01-01 10:00:00"), row("A", 8.0, "2024-01-02 10:00:00")]])
    root = str(tmp_path / "alerts")
    first = streams.stream_drop_alerts(spark, src, root, files_per_trigger=1)
    assert [r.price_date.day for r in first.collect()] == [2]
    write_arrivals(spark, src, [[row("A", 12.0, "2024-01-02 11:00:00")]])
    second = streams.stream_drop_alerts(spark, src, root, files_per_trigger=1)
    assert second.count() == 0
    events = spark.read.parquet(os.path.join(root, "alerts")).orderBy("version").collect()
    assert [(e.version, e.action, e.price_date.day) for e in events] == [(0, "raise", 2), (1, "withdraw", 2)]


def test_late_rows_are_kept_however_late(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    write_arrivals(
        spark,
        src,
        [
            [row("A", 10.0, "2024-01-20 10:00:00")],
            [row("A", 8.0, "2024-01-07 10:00:00")],
            [row("A", 8.0, "2024-01-21 10:00:00"), row("A", 9.0, "2024-01-07 23:00:00")],
            [row("A", 7.0, "2024-03-30 10:00:00")],
            [row("A", 6.0, "2024-01-07 12:00:00"), row("A", 6.0, "2024-01-07 12:00:00")],
        ],
    )
    daily = streams.stream_daily_prices(spark, src, str(tmp_path / "daily"), files_per_trigger=1)
    days = {(r.price_date.month, r.price_date.day): r.avg_price for r in daily.collect()}
    assert days == {(1, 20): 10.0, (1, 7): 7.25, (1, 21): 8.0, (3, 30): 7.0}
    assert daily.filter(F.col("product_id") != "A").count() == 0


@pytest.mark.parametrize("stream", [streams.stream_daily_prices, streams.stream_price_history, streams.stream_drop_alerts, streams.stream_dashboard_kpis])
def test_files_without_rows_are_harmless(spark, tmp_path, stream):
    src, root = str(tmp_path / "arrivals"), str(tmp_path / "out")
    write_arrivals(spark, src, [[]])
    stream(spark, src, root, files_per_trigger=1).collect()
    write_arrivals(spark, src, [BATCHES[0], [], BATCHES[1]])
    again = stream(spark, src, root, files_per_trigger=1)
    write_arrivals(spark, str(tmp_path / "other"), BATCHES[:2])
    assert again.count() and same(again, stream(spark, str(tmp_path / "other"), str(tmp_path / "whole")))


def test_drops_are_computed_from_the_days_that_a_batch_reaches_back(spark, tmp_path):
    def batch(*rows):
        full = [(i, n, None, p, None, None, None, f"2026-03-{d:02d} 10:00:00", "store") for i, n, d, p in rows]
        return spark.createDataFrame(full, OBSERVATION_SCHEMA)

    store = HistoryStore(spark, str(tmp_path / "history"))
    store.apply(batch(("a", "x", 1, 9.0), ("a", "x", 2, 8.0), ("a", "x", 9, 7.0), ("b", "y", 3, 5.0), ("b", "y", 8, 4.0)), "one")
    # A late row for day 5 ends the drop of day 9, and the row before it is an earlier day of the first batch.
    store.apply(batch(("a", "x", 5, 6.0)), "two")
    got = {(r.product_id, r.price_date.day): (r.now and r.now.price_change, r.before and r.before.price_change) for r in store.drops_since("two").collect()}
    # The batch has no row of the other product, so nothing of it is computed.
    assert got == {("a", 5): (-2.0, None), ("a", 9): (None, -1.0)}
