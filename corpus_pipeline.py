"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before it kept, and its result is
stored before the next begins, so a failed stage can be run again on its own.
Near copies and benchmark passages are dropped row by row, so documents without
an id and rows that share one are filtered like all others.

Decisions are made by ``doc_id``, ``text`` and ``source`` alone.  All other
columns come out with their values unchanged, whatever they are called; only a
column ``shard`` is replaced by the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from pricelens.llm.words import small_batches
from pricelens.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


#: The columns that decide.
DECIDING = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """All columns that don't decide in one, ``others``, so that none of them is taken for one that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in DECIDING]
    return docs.select(*[c for c in docs.columns if c in DECIDING], *[F.struct(*others).alias("others")] * bool(others))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col(c) if c in DECIDING else F.col("others").getField(c).alias(c) for c in columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """Packed rows with a ``key`` of their own, in order of ids with missing ones last; stored, as row numbers change when computed again."""
    path = work_dir(docs.sparkSession, "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    _packed(docs).withColumn("key", key).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without(numbered: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the rows whose keys were found, which are stored first so that Spark knows their size."""
    path = work_dir(numbered.sparkSession, "dropped")
    found.select("doc_id.row").write.parquet(path)
    dropped = numbered.sparkSession.read.parquet(path)
    return _unpacked(numbered.join(dropped, numbered["key.row"] == dropped["row"], "left_anti"), columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    model = toxicity.fit_model(docs, _table(spark, tables_dir, "labels"))
    return _unpacked(toxicity.score_texts(_packed(docs), model).where("score < 0.7"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    numbered = _numbered(docs)
    groups = jaccard_join.similar_groups(numbered.select(F.col("key").alias("doc_id"), "text"))
    return _without(numbered, groups.where("doc_id != component_id"), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a benchmark item."""
    numbered = _numbered(docs)
    with small_batches(spark):
        found = decontamination.find_passages(numbered.select(F.col("key").alias("doc_id"), "text"), _table(spark, tables_dir, "benchmark"))
        return _without(numbered, found.where("n_hit > 0"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of all words."""
    mixed = mixing.mix_sources(_packed(docs))
    return _unpacked(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ``shard`` that each document belongs to by its id, or by its text if it has none."""
    return sharding.assign_shards(docs, F.coalesce("doc_id", F.xxhash64("text")), sharding.EIGHT_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
