"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue in a hashed order.  A document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's target.  All queues are merged in order of finish time and cut where
the words sent reach the budget, so every source has then sent close to its
target.  A source whose target exceeds its size is queued again, up to
``max_repeats`` times.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))), F.lit(0)).cast("long")


def _running(df: DataFrame, group: Sequence[str], part: str, order: str, value: str, out: str) -> DataFrame:
    """Running total of ``value`` in ``order``; equal places share one total.

    ``part`` cuts each group into consecutive ranges, so that no group is
    summed by one task; the ranges' totals say where each one starts.
    """
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*group, part)
        .agg(F.sum(value).alias("__sum"))
        .select(*group, part, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(*group, part).orderBy(order)
    return df.join(starts, [*group, part]).withColumn(out, F.col("__start") + F.sum(value).over(within)).drop("__start")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Target of each source: its weighted share of all words, at most ``max_repeats`` times its size.

    What a capped source leaves is shared by weight among the rest.  Sources
    are capped in order of size over weight, so the final share per weight is
    the first one that caps none of the sources behind it.  ``sizes`` has one
    row per source (``source, source_size``); that list must fit one task.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("__i", (F.row_number().over(by_name) - 1) % len(weights)).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("__i") + 1)
    )
    cap = F.col("source_size") * float(max_repeats)
    by_cap = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    ahead, everyone = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    shares = ranked.withColumn(
        "__share",
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(ahead), F.lit(0.0)))
        / F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    # The share per weight of the first source in this order that is not capped.
    share = F.min(F.when(F.col("__share") * F.col("weight") <= cap, F.struct(cap / F.col("weight"), F.col("__share").alias("share")))).over(everyone)["share"]
    return shares.withColumn("target", F.least(cap, F.coalesce(share * F.col("weight"), cap))).select(
        "source", "source_size", "weight", "target"
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3, seed: int = 0, range_bits: int = 10
) -> DataFrame:
    """Add ``size, source_size, target`` and ``copies`` (how often the mix takes the document).

    A NULL source is a source of its own, behind the others.  Documents without
    words cost nothing and are taken once.  Rows equal in ``doc_id`` and text
    share one place in the queue.  The same rows always give the same mix.
    Columns of these names that ``docs`` already has are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies")
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    measured = docs.withColumn("size", word_count(F.col("text"))).withColumn("__place", place)

    # The queues need no texts; they are stored once as (source, place, size).
    path = work_dir(spark, "mix")
    measured.select("source", F.col("__place").alias("place"), "size").write.parquet(path)
    queued = spark.read.parquet(path).select(F.struct("source").alias("key"), "place", "size")
    targets = source_targets(
        queued.groupBy("key").agg(F.sum("size").alias("source_size")).select("key.source", "source_size"), weights, max_repeats
    )
    targets_path = work_dir(spark, "mix-targets")
    targets.select(F.struct("source").alias("key"), "source_size", "target").write.parquet(targets_path)
    targets = spark.read.parquet(targets_path)

    waiting = queued.where("size > 0").withColumn("part", F.shiftright("place", 64 - range_bits))
    sent = _running(waiting, ["key"], "part", "place", "size", "sent").join(targets, "key")
    # A source queues again only while its target exceeds what it has sent.
    again = F.filter(F.array(*(F.lit(r) for r in range(max_repeats))), lambda r: r * F.col("source_size") < F.col("target"))
    rounds = sent.withColumn("round", F.explode(again))
    finish = (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target")
    merged = rounds.select("key", "round", "place", "size", finish.alias("finish"), F.lit(0).alias("all")).withColumn(
        "part", F.floor(F.col("finish") * (1 << range_bits))
    )
    budget = round(targets.agg(F.sum("target")).first()[0] or 0.0)
    taken = _running(merged, ["all"], "part", "finish", "size", "total").where(F.col("total") <= budget)

    # A queue is served in order, so the last place taken in each round says it all.
    cuts = taken.groupBy("key", "round").agg(F.max("place").alias("cut")).groupBy("key").agg(F.collect_list("cut").alias("cuts"))
    limits_path = work_dir(spark, "mix-limits")
    targets.join(cuts, "key", "left").write.parquet(limits_path)
    # Read back, so that Spark knows its size when it decides on a broadcast.
    limits = spark.read.parquet(limits_path).withColumnsRenamed({"key": "__key", "cuts": "__cuts"})
    served = F.size(F.filter(F.coalesce("__cuts", F.array().cast("array<bigint>")), lambda c: F.col("__place") <= c))
    return (
        measured.join(limits, F.col("source").eqNullSafe(F.col("__key.source")))
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(served).cast("int"))
        .drop("__key", "__cuts", "__place")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
