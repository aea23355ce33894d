"""Exact top-k search by inner product, with segment statistics as bounds.

A vector is cut into segments, each with a mean and the length of what deviates
from it.  Products of means plus products of deviations bound the inner product
from above (and so the distance from below).  Bounds are taken from few long
segments to many short ones, and only pairs that still can reach a query's
k-th best score are computed exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir

#: Queries searched in one pass over the vectors; they are sent to every task.
QUERIES_PER_PASS = 4096
#: Segments of each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Vectors compared at a time.
ROWS = 512


def _statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Per resolution, rows whose products bound the products of the vectors."""
    out = []
    for segments in RESOLUTIONS:
        cuts = [part for part in np.array_split(np.arange(vectors.shape[1]), segments) if len(part)]
        means = np.stack([vectors[:, c].mean(1) for c in cuts], 1) if cuts else np.zeros((len(vectors), 0))
        rest = np.stack([np.linalg.norm(vectors[:, c] - means[:, [i]], axis=1) for i, c in enumerate(cuts)], 1) if cuts else means
        out.append(np.concatenate([means * np.sqrt([len(c) for c in cuts]), rest], 1))
    return out


class _Best:
    """The best scores so far of queries whose vectors have one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = _statistics(vectors.astype(float))
        self.least = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0), np.int64)  # query, vector id, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        possible = np.ones((len(self.ids), len(ids)), bool)
        for ours, theirs in zip(self.statistics, _statistics(vectors.astype(float))):
            bound = ours @ theirs.T
            possible &= bound + 1e-9 * np.abs(bound) + 1e-6 >= self.least[:, None]
        query, row = np.nonzero(possible)
        exact = np.concatenate([np.zeros(0, np.int64), *(
            np.einsum("ij,ij->i", self.vectors[query[i : i + 65536]], vectors[row[i : i + 65536]]) for i in range(0, len(query), 65536)
        )])
        keep = (exact >= self.least[query]) & (self.ids[query] != ids[row])
        new = np.stack([query[keep], ids[row[keep]], exact[keep]])
        if not new.shape[1]:
            return
        rows = np.concatenate([self.found, new], 1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        self.found = rows[:, np.arange(rows.shape[1]) - first < self.k]
        counts = np.bincount(self.found[0], minlength=len(self.ids))
        full = np.flatnonzero(counts == self.k)
        self.least[full] = self.found[2][np.cumsum(counts)[full] - 1]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  Ties go to the
    smaller id, rows with the query's own id don't compete, and vectors are only
    compared with those of the same length.  Rows without an id take no part;
    equal query rows are one query.
    """
    spark = vectors.sparkSession
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector").distinct()
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    # Each pass is stored, so neither the plan nor what executors hold grows with the number of queries.
    schema, path = "query_id long, vec_id long, score long", work_dir(spark, "nearest-vectors")
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = math.ceil(queries.count() / QUERIES_PER_PASS)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast([
            (part["vec_id"].to_numpy(np.int64), np.array([*part["vector"]], np.int64).reshape(len(part), n)) for n, part in own.groupby(own["vector"].map(len))
        ])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {v.shape[1]: _Best(ids, v, k) for ids, v in sent.value}
            for batch in batches:
                ids, rows = batch.column(0).to_numpy(), batch.column(1)
                lengths = rows.value_lengths().to_numpy()
                for n in set(lengths.tolist()) & set(best):
                    at = np.flatnonzero(lengths == n)
                    own = rows.take(pa.array(at)).flatten().to_numpy().reshape(len(at), n)
                    for i in range(0, len(at), ROWS):
                        best[n].add(ids[at[i : i + ROWS]], own[i : i + ROWS])
            for b in best.values():
                yield pa.record_batch({"query_id": b.ids[b.found[0]], "vec_id": b.found[1], "score": b.found[2]})

        vectors.mapInArrow(search, schema).write.mode("append").parquet(path)
        sent.destroy()
    found = spark.read.schema(schema).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL if a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors.where("vec_id % 50 = 0"), vectors)
