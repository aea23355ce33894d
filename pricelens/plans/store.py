"""Tables that grow by named batches, each stored exactly once.

A batch is a partition of its table, written with dynamic partition overwrite:
Spark prepares its files aside and moves the whole partition into place at the
end.  So a stopped run leaves nothing that readers see, a repeated run finds the
batch and adds nothing, overlapping runs of one batch leave it once, and
different batches can be written at the same time.

``AppendTable`` keeps raw rows.  ``HistoryStore`` keeps the daily sums of each
batch of observations and derives the price history from them, so that a batch
costs no more than its own rows, however late they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import money
from pricelens.operators.history import (
    STATE_COLUMNS,
    aggregate_state,
    history_from_state,
    id_window,
    merge_state,
    trend_label,
    with_means,
    with_observed_day,
)
from pricelens.schemas import DAILY_COLUMNS, DAILY_KEY, HISTORY_COLUMNS, PRICE_DROP
from pricelens.sources.tables import path_exists


class AppendTable:
    """A table of rows appended batch by batch, each batch exactly once."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def holds(self, batch_id: str) -> bool:
        """Whether rows of the batch are stored."""
        return not self.read(batch_id).isEmpty()

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as batch ``batch_id``; False when the batch is stored already."""
        if self.holds(batch_id):
            return False
        rows = df.select(*self.schema.fieldNames(), F.lit(batch_id).alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.root)
        return True

    def read_batches(self) -> DataFrame:
        """All rows with their ``batch_id``."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.StringType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def read(self, batch_id: str | None = None) -> DataFrame:
        """All rows, or those of one batch."""
        rows = self.read_batches()
        return (rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)).select(*self.schema.fieldNames())


_SUM_TYPES = {
    **dict.fromkeys(DAILY_KEY, T.StringType()), "price_date": T.DateType(), "min_price": T.DoubleType(), "max_price": T.DoubleType(),
}
SUM_SCHEMA = T.StructType([T.StructField(c, _SUM_TYPES.get(c, T.LongType())) for c in STATE_COLUMNS])


# Ids are told apart by so many hash values when the rows that a batch may have changed are looked up.
ID_PLACES = 1 << 20


class HistoryStore:
    """The daily price history, kept as the daily sums of each batch of observations."""

    def __init__(self, spark: SparkSession, root: str):
        self.sums = AppendTable(spark, root, SUM_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Add a batch of raw observations; False when it is stored already.

        The sums of an id are stored together, so that ``drops_since`` finds its last day in one place.
        """
        return self.sums.append(aggregate_state(with_observed_day(batch), DAILY_KEY).repartition("product_id"), batch_id)

    def daily_prices(self) -> DataFrame:
        """The daily roll-up over all batches."""
        return with_means(merge_state(self.sums.read())).select(*DAILY_COLUMNS)

    def history(self, sums: DataFrame | None = None) -> DataFrame:
        """The price history over all batches, or over the given ``sums``."""
        return history_from_state(with_means(merge_state(sums or self.sums.read()))).select(*HISTORY_COLUMNS)

    def drops_since(self, batch_id: str) -> DataFrame:
        """The history's keys that the latest batch may have changed, with their price drop now and before it.

        ``now`` and ``before`` hold ``prev_price``, ``avg_price`` and
        ``price_change``, and are NULL where the row is no price drop.  Only ids
        of the batch can have changed, from their earliest day in it on; of the
        days before, only the last row of each id is needed.  So the work follows
        the batch's ids and the days that it reaches back, not the whole history.
        The ids are looked up by hash in a table of bounded size, so a few others
        may come along.
        """
        sums = self.sums.read_batches().select(*DAILY_KEY, "price_units", "price_count", "batch_id")
        own = F.col("batch_id") == batch_id
        day = F.coalesce("price_date", F.lit("0001-01-01").cast("date"))
        place_of_id = F.pmod(F.xxhash64("product_id"), F.lit(ID_PLACES)).alias("_place")
        reach = sums.where(own).groupBy(place_of_id).agg(F.min(day).alias("_first"))
        sums = sums.select("*", place_of_id).join(F.broadcast(reach), "_place").select(*sums.columns, (day >= F.col("_first")).alias("_changed"))
        # The last row of an id before that day is also the last one in every batch that has a part of it.
        place = F.struct("price_date", "product_name", F.col("category").isNull(), "category")
        rest = [c for c in sums.columns if c not in ("product_id", "batch_id")]
        last = sums.where(~F.col("_changed")).groupBy("product_id", "batch_id").agg(F.max_by(F.struct(*rest), place).alias("r"))
        parts = sums.where("_changed").unionByName(last.select("product_id", "r.*", "batch_id")).repartition("product_id")
        earlier = [F.sum(F.when(~own, F.col(c))).alias(f"_{c}") for c in ("price_units", "price_count")]
        rows = parts.groupBy(*DAILY_KEY, "_changed").agg(F.sum("price_units").alias("price_units"), F.sum("price_count").alias("price_count"), *earlier)

        w = id_window()
        now = F.struct(money.mean_from_units("price_units", "price_count").alias("mean"), F.col("price_units").alias("units"), F.col("price_count").alias("count"))
        before = F.struct(money.mean_from_units("_price_units", "_price_count").alias("mean"), F.col("_price_units").alias("units"), F.col("_price_count").alias("count"))
        rows = rows.select(*DAILY_KEY, "_changed", now.alias("now"), F.when(F.col("_price_count").isNotNull(), before).alias("before"))
        rows = rows.withColumns({
            "prev_now": F.lag("now").over(w),
            "prev_before": F.last("before", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        })
        return rows.where("_changed").select(*DAILY_KEY, _drop("now").alias("now"), _drop("before").alias("before"))


def _drop(row: str) -> Column:
    """The figures of a price drop from the row before to ``row``, or NULL."""
    mean, prev = F.col(f"{row}.mean"), F.col(f"prev_{row}.mean")
    sign = money.compare_means(f"{row}.units", f"{row}.count", f"prev_{row}.units", f"prev_{row}.count")
    figures = F.struct(prev.alias("prev_price"), mean.alias("avg_price"), (mean - prev).alias("price_change"))
    return F.when(trend_label(sign, prev) == PRICE_DROP, figures)
