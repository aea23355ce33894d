"""Find hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, computed without multiplying
(the method of Four Russians).  Eight components of an anchor have 256 subset
sums, which are tabled once; eight components of a candidate have one byte per
binary digit, which picks the sum of those anchor components whose partner has
that digit.  Shifting and adding the picked sums, digit by digit, gives the score.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir

#: Anchors searched for in one pass over the rows; they are sent to every task.
ANCHORS_PER_PASS = 4096
#: Anchors with tables at a time, and candidates scored at a time.
TABLED, ROWS = 64, 1024


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of all 256 subsets, a column per anchor."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + groups[:, j, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The binary digits of the components, highest first, packed into a byte for eight components."""
    highest = int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length()  # the sign's place in two's complement
    return np.stack([np.packbits((vectors >> at) & 1 == 1, axis=1, bitorder="little").T for at in range(highest, -1, -1)])


def products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of each candidate (row) and anchor (column)."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for k, plane in enumerate(planes):
        scores <<= 1
        for table, picked in zip(sums, plane):
            if k:
                scores += table[picked]
            else:
                scores -= table[picked]  # the sign's digit counts negative
    return scores


class _Best:
    """The ``k`` best rows seen so far of each query; a row with the same id and score counts once."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.full(queries, np.iinfo(np.int64).min)
        self.found = np.zeros((3, 0), np.int64)  # query, score, id

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        keep = score >= self.least[query]
        if not keep.any():
            return
        rows = np.concatenate([self.found, np.stack([query[keep], score[keep], ids[keep]])], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])]
        self.found = rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < self.k]
        counts = np.bincount(self.found[0], minlength=len(self.least))
        full = np.flatnonzero(counts == self.k)
        self.least[full] = self.found[1][np.cumsum(counts)[full] - 1]


def _scored(
    batches: Iterator[pa.RecordBatch], anchors: list[np.ndarray], wanted: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """``scores, anchors, ids, labels`` of blocks of candidates and anchors with vectors of one length.

    If ``wanted`` has a label for each anchor, only candidates with that label are scored.
    """
    lengths = np.array([len(vector) for vector in anchors])
    for batch in batches:
        ids, labels, rows = (batch.column(name) for name in ("vec_id", "label", "vector"))
        ids, labels, sizes = ids.to_numpy(), labels.to_numpy(), rows.value_lengths().to_numpy()
        theirs, own = (sizes, labels), (lengths, wanted)
        if wanted is None:
            theirs, own = (sizes, np.zeros_like(sizes)), (lengths, np.zeros_like(lengths))
        for n, label in set(zip(*map(np.ndarray.tolist, theirs))) & set(zip(*map(np.ndarray.tolist, own))):
            places, ours = (np.flatnonzero((a == n) & (b == label)) for a, b in (theirs, own))
            vectors = rows.take(pa.array(places)).flatten().to_numpy().reshape(len(places), n)
            blocks = [(places[i : i + ROWS], bit_planes(vectors[i : i + ROWS])) for i in range(0, len(places), ROWS)]
            for i in range(0, len(ours), TABLED):
                block = ours[i : i + TABLED]
                sums = subset_sums(np.array([anchors[a] for a in block], np.int64).reshape(len(block), n))
                for at, planes in blocks:
                    yield products(sums, planes), block, ids[at], labels[at]


def _top(found: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` best rows of each query out of those that the tasks found."""
    order = Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _positives(rows: DataFrame, sent: Broadcast, k: int) -> DataFrame:
    """``anchor, vec_id, score, rank``: the best rows with the anchor's label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        best = _Best(len(ids), k)
        for scores, block, theirs, _ in _scored(batches, vectors, labels):
            row, column = np.nonzero(theirs[:, None] != ids[block])
            best.add(block[column], scores[row, column], theirs[row])
        yield pa.record_batch(dict(zip(("anchor", "score", "vec_id"), best.found)))

    return _top(rows.mapInArrow(search, "anchor long, score long, vec_id long"), "anchor", k)


def _negatives(rows: DataFrame, sent: Broadcast, wanted: Broadcast, k: int, percent: int) -> DataFrame:
    """``pair, vec_id, score, rank``: the best rows of another label within reach of each wanted positive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, labels, vectors = sent.value
        owner, most = wanted.value  # in order of anchors
        best = _Best(len(owner), k)
        for scores, block, theirs, their_labels in _scored(batches, vectors):
            pairs = np.flatnonzero(np.isin(owner, block))
            column = np.searchsorted(block, owner[pairs])
            scores, others = scores[:, column], their_labels[:, None] != labels[owner[pairs]]
            near = (scores <= most[pairs]) & (100 * scores >= percent * most[pairs]) & (scores >= best.least[pairs])
            row, pair = np.nonzero(others & near)
            best.add(pairs[pair], scores[row, pair], theirs[row])
        yield pa.record_batch(dict(zip(("pair", "score", "vec_id"), best.found)))

    return _top(rows.mapInArrow(search, "pair long, score long, vec_id long"), "pair", k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` and ``vector`` (whole numbers).  An
    anchor's positives are the best rows of its label other than those with its
    own id.  For each of them, the best rows of other labels are returned that
    score no higher and at least ``percent`` per cent of it.  Ties go to the
    smaller id.  Rows with a NULL in any of the three columns take no part,
    other columns are not read, vectors are only compared with those of the
    same length, and repeated rows count once.  Scores must fit in 64 bits.

    Each pass over the rows serves a bounded number of anchors and stores what
    it found, so neither tasks nor plans grow with the number of anchors.
    """
    spark = rows.sparkSession
    columns = ["vec_id", "label", "vector"]
    anchors, rows = (table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna() for table in (anchors, rows))
    own, path = work_dir(spark, "anchors"), work_dir(spark, "hard-negatives")
    anchors.distinct().write.parquet(own)
    anchors = spark.read.parquet(own)
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], kind).write.parquet(path)
    passes = math.ceil(anchors.count() / ANCHORS_PER_PASS)
    for turn in range(passes):
        part = anchors.where(F.pmod(F.xxhash64(*columns), F.lit(passes)) == turn).toPandas()
        ids = part["vec_id"].to_numpy(np.int64)
        sent = spark.sparkContext.broadcast((ids, part["label"].to_numpy(np.int64), part["vector"].tolist()))
        pairs = _positives(rows, sent, positives).toPandas().sort_values(["anchor", "rank"], ignore_index=True)
        pairs = pairs.assign(pair=pairs.index, anchor_id=ids[pairs["anchor"]])
        wanted = spark.sparkContext.broadcast((pairs["anchor"].to_numpy(np.int64), pairs["score"].to_numpy(np.int64)))
        found = _negatives(rows, sent, wanted, negatives, percent)
        named = spark.createDataFrame(
            pairs[["pair", "anchor_id", "vec_id", "score"]], "pair long, anchor_id long, positive_id long, positive_score long"
        )
        found.join(F.broadcast(named), "pair").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(kind).parquet(path)
