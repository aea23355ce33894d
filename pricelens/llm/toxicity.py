"""Score texts for toxicity by their highest-scoring passages.

Words that stand in texts labelled toxic significantly more often (or less)
than in others have a log-odds score, under a Dirichlet prior that holds rare
words back; every other word costs a little.  One linear scan finds all
maximal-scoring passages of a text.  By extreme-value theory the best passage
of a harmless text of ``n`` words scores about ``log(n)``, so only the excess
over that counts, and a logistic curve fitted on labelled texts turns it into
a probability.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.words import ALPHANUMERIC, Words, small_batches, split_words
from pricelens.session import work_dir

#: Bytes of a word's beginning that stand for its stem where the word itself is unknown.
STEMS = (6, 5, 4)
#: Labelled texts that the model is fitted on, at most, of each label.
SAMPLE = 10_000
#: Texts scored at a time.
ROWS = 1024
#: Share of a term's own count that the prior adds to both sides.
PRIOR = 0.01


class Model(NamedTuple):
    """Known terms in ascending order with their scores, the cost of any other word, and the curve's slope and shift."""

    terms: np.ndarray
    scores: np.ndarray
    other: float
    slope: float
    shift: float


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages ``(start, stop, score)``, in one scan over the words.

    No passage can be extended or cut to score more, and none overlap; without
    a word that scores above 0 there are none.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, total before and after, nearest earlier one that begins lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(total[at]), float(total[at + 1])
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, at + 1, before, after, lower))
    return [(start, stop, after - before) for start, stop, before, after, _ in found]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each word or stem stands."""
    for batch in batches:
        toxic, seen = batch.column(1).to_numpy(), []
        for words in split_words(batch.column(0), ALPHANUMERIC, STEMS):
            owner = words.owner()
            for terms in (words.hashes, *words.stems):
                own = np.unique(np.stack([terms, owner.astype(np.uint64)])[:, terms != 0], axis=1)
                seen.append(np.stack([own[0], toxic[own[1].astype(np.int64) + words.row].astype(np.uint64)]))
        if seen:
            terms, labels = np.concatenate(seen, axis=1)
            known, at = np.unique(terms, return_inverse=True)
            n_toxic = np.bincount(at, labels, len(known)).astype(np.int64)
            yield pa.record_batch({"term": known.view(np.int64), "toxic": n_toxic, "clean": np.bincount(at, minlength=len(known)) - n_toxic})


def _significant(counts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Log-odds of the terms whose share of toxic texts chance doesn't explain, however many terms are tried."""
    n = F.col("toxic") + F.col("clean")

    def surprise(part: Column, texts: int) -> Column:
        return F.when(part > 0, part * F.log(part / (n * (texts / (n_toxic + n_clean))))).otherwise(0.0)

    tried = counts.count()
    odds = F.log((F.col("toxic") + PRIOR * n) / n_toxic) - F.log((F.col("clean") + PRIOR * n) / n_clean)
    excess = surprise(F.col("toxic"), n_toxic) + surprise(F.col("clean"), n_clean)
    return counts.where(excess > math.log(tried + 1) + 3).select("term", odds.alias("score"))


def _word_scores(words: Words, model: Model) -> np.ndarray:
    """Each word's score, or else that of its longest known stem."""
    out, open_ = np.full(len(words.hashes), model.other), np.ones(len(words.hashes), bool)
    if len(model.terms):
        for terms in (words.hashes, *words.stems):
            index = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            known = open_ & (model.terms[index] == terms)
            out[known] = model.scores[index[known]]
            open_ &= ~known
    return out


def _excess(column: pa.Array, model: Model) -> Iterator[tuple[float, int]]:
    """Per text: what its significant passages score beyond chance, and their number."""
    for words in split_words(column, ALPHANUMERIC, STEMS):
        scores = _word_scores(words, model)
        rises = np.concatenate([[0], np.cumsum(scores > 0)])[words.first]
        for i in range(len(words.first) - 1):
            chance = math.log(words.first[i + 1] - words.first[i] + 1)
            found = passages(scores[words.first[i] : words.first[i + 1]]) if rises[i + 1] > rises[i] else []
            beyond = [score - chance for _, _, score in found if score > chance]
            yield (sum(beyond), len(beyond)) if beyond else (max([0.0, *(s for _, _, s in found)]) - chance, 0)


def _curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a small penalty."""
    features, at = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (weight * (toxic - p)) - 0.01 * at
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(at[0]), float(at[1])


def fit_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from labelled texts: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``sample`` texts of each label are used, chosen by a hash of their
    ids; their ids are sent to every task.  An id with several labels counts as
    toxic if one of them says so.  Without labels every text scores 0.
    """
    with small_batches(docs.sparkSession):
        return _fitted(docs, labels, sample)


def _fitted(docs: DataFrame, labels: DataFrame, sample: int) -> Model:
    spark = docs.sparkSession
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    path = work_dir(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").where(
        "text IS NOT NULL"
    ).dropDuplicates().write.parquet(path)
    texts = spark.read.parquet(path)
    found = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not found.get(0) or not found.get(1):
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, -30.0)

    counts_path = work_dir(spark, "toxicity-terms")
    counts = texts.mapInArrow(_term_counts, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts.write.parquet(counts_path)
    # Few terms are significant: each must stand in many of the bounded number of texts.
    terms = _significant(spark.read.parquet(counts_path), found[1], found[0]).toPandas()
    hashes = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], terms["score"].to_numpy()[order], -0.02, 1.0, 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": [x for x, _ in _excess(batch.column(0), model)], "toxic": batch.column(1)}, schema=pa.schema([("x", pa.float64()), ("toxic", pa.int64())]))

    points = texts.mapInArrow(measure, "x double, toxic long").toPandas()
    toxic = points["toxic"].to_numpy(float)
    weight = np.where(toxic == 1, totals[1] / found[1], totals[0] / found[0])
    slope, shift = _curve(points["x"].to_numpy(), toxic, weight / weight.mean())
    return model._replace(slope=slope, shift=shift)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1) and ``n_passages`` to every row; only ``text`` decides.

    NULL and empty texts have no passages.  Columns of these names are replaced.
    """
    docs = docs.drop("score", "n_passages")
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")
    schema = docs.selectExpr("*", "0D AS score", "0L AS n_passages").schema
    for field in schema:
        field.nullable = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows.slice(start, ROWS) for rows in batches for start in range(0, rows.num_rows, ROWS)):
            x, n = np.array(list(_excess(batch.column(at), sent.value)) or np.zeros((0, 2))).T
            p = 1 / (1 + np.exp(-np.clip(sent.value.slope * x + sent.value.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array(n.astype(np.int64))], [*batch.schema.names, "score", "n_passages"])

    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, with a model that learns from two thirds of the labels."""
    docs, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_passages"
    )
