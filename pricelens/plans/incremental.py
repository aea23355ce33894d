"""Incremental jobs: batches of observations added to what is stored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.history import price_history, with_observed_day
from pricelens.plans.store import AppendTable, HistoryStore
from pricelens.session import work_dir
from pricelens.sources.tables import replace_table


def merge_increment(store: HistoryStore, batch: DataFrame, batch_id: str) -> bool:
    """Merge a batch of raw observations into the stored history; False when it is in already.

    The batch's daily groups count for the groups of the same key, and the
    previous price, change and trend of all later rows follow from them.
    """
    return store.apply(batch, batch_id)


def build_incrementally(store: HistoryStore, batches: Iterable[tuple[str, DataFrame]], stop_after: int | None = None) -> list[str]:
    """Add the batches in order and return the ids of those that were new.

    Stored batches are skipped, so a stopped run resumes where it stopped.
    ``stop_after`` ends the run after that many batches, as an operator would.
    """
    return [batch_id for k, (batch_id, df) in enumerate(batches) if (stop_after is None or k < stop_after) and store.apply(df, batch_id)]


def append_batch(table: AppendTable, batch: DataFrame, batch_id: str) -> bool:
    """Append a batch of raw observations once; repeats of an id add nothing."""
    return table.append(batch, batch_id)


def withdraw_observations(
    spark: SparkSession, raw: tuple[str, str], models: tuple[str, str], source: str, first_date: str, last_date: str
) -> DataFrame:
    """Take a store's faulty delivery out of the raw table and correct the stored price history.

    ``raw`` and ``models`` are the name and location of the raw observations
    and of the price history over them.  Withdrawn are all rows of exactly this
    source observed from the first to the last date.  Only the history of the
    products concerned is computed anew.  It is stored before the raw table is
    replaced, so a run that was stopped in between finds the delivery again and
    ends in the same state; withdrawing it twice changes nothing.  Returns the
    stored history.
    """
    obs = with_observed_day(spark.table(raw[0]))
    between = F.col("price_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    withdrawn = F.coalesce((F.col("source") == source) & between, F.lit(False))
    path = work_dir(spark, "withdrawn-ids")
    obs.where(withdrawn).select(F.col("product_id").alias("id")).distinct().write.parquet(path)
    ids = spark.read.parquet(path)
    if not ids.isEmpty():
        concerned = F.col("product_id").eqNullSafe(F.col("id"))
        kept = obs.where(~withdrawn).drop("price_date")
        corrected = price_history(kept.join(ids, concerned, "left_semi"))
        replace_table(spark.table(models[0]).join(ids, concerned, "left_anti").unionByName(corrected), *models)
        replace_table(kept, *raw)
    return spark.table(models[0])
