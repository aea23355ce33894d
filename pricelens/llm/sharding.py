"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the key and
the child's path, and the smallest draw wins, so a child receives keys in
proportion to its weight.  A draw depends on the key and that child alone:
when a weight changes, keys only move into or out of the subtree that changed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Shard(NamedTuple):
    """A leaf of the tree: its place, its number and its share of the keys."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


#: Two regions of two racks of two shards.
EIGHT_SHARDS = tuple(Shard(f"region{i // 4}", f"rack{i // 2 % 2}", i) for i in range(8))


def grown(shards: Sequence[Shard]) -> tuple[Shard, ...]:
    """One more shard, in a region of its own, so that no key moves between old shards."""
    number = max(s.number for s in shards) + 1
    return (*shards, Shard(f"region-of-{number}", "rack0", number))


def _winner(key: Column, path: str, weights: dict) -> Column:
    """The child of ``path`` with the smallest draw for this key."""

    def draw(child) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child}")), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weights[child]))

    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = F.array(*(F.struct(draw(c).alias("draw"), F.lit(c).alias("child")) for c in sorted(weights)))
    return F.array_min(draws)["child"]


def _level(key: Column, chosen: Column, parents: dict[str, dict]) -> Column:
    """Descend from the chosen parent, whichever it is, to one of its children."""
    branches = [(parent, _winner(key, parent, children)) for parent, children in sorted(parents.items())]
    out = F.when(chosen == branches[0][0], branches[0][1])
    for parent, child in branches[1:]:
        out = out.when(chosen == parent, child)
    return out


def assign_shards(df: DataFrame, key: Column, shards: Sequence[Shard], out: str = "shard") -> DataFrame:
    """Add the shard number of each row.

    Only ``key`` and the tree decide, so equal keys share a shard, a NULL key
    is a key like any other, and an empty table stays empty.
    """
    if not shards or any(not (s.weight > 0 and math.isfinite(s.weight)) for s in shards):
        raise ValueError("a tree needs shards, each with a positive weight")
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[int, float]] = {}
    for s in shards:
        rack = f"{s.region}/{s.rack}"
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
        racks.setdefault(s.region, {})[rack] = racks.get(s.region, {}).get(rack, 0.0) + s.weight
        leaves.setdefault(rack, {})[s.number] = s.weight
    region, rack = f"__{out}_region", f"__{out}_rack"
    return (
        df.withColumn(region, _winner(key, "", regions))
        .withColumn(rack, _level(key, F.col(region), racks))
        .withColumn(out, _level(key, F.col(rack), leaves).cast("int"))
        .drop(region, rack)
    )


def number_rows(df: DataFrame, group: str, order: Sequence[str], out: str = "slot", ranges: int = 1024) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is dealt over ``ranges`` hash ranges that are numbered in parallel;
    the ranges' row counts (``ranges`` rows a group) say where each one starts.
    """
    part = "__range"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(ranges)).cast("int"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, part)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(F.col(group).alias("__group"), F.col(part).alias("__part"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(group, part).orderBy(*order)
    return (
        dealt.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col(part) == F.col("__part")))
        .withColumn(out, F.col("__start") + F.row_number().over(within) - 1)
        .drop(part, "__group", "__part", "__start")
    )


def shard_placement(docs: DataFrame, shards: Sequence[Shard] = EIGHT_SHARDS) -> DataFrame:
    """Each document's shard, its slot there, and its shard after adding one more.

    Only ``doc_id`` and the tree decide (the law ``key``).  A NULL text has no
    bytes, so its size is 1 and its checksum that of no bytes.  Repeated rows
    each get a slot.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = assign_shards(rows, F.col("doc_id"), shards)
    rows = number_rows(rows, "shard", ["doc_id", "text_crc32", "size"])
    return assign_shards(rows, F.col("doc_id"), grown(shards), out="grown_shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of all documents on eight shards."""
    return shard_placement(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
