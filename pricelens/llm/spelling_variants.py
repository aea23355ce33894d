"""Group the spellings of a word: find words one letter apart and their usual form.

Every beginning of a word is a node of a trie and every ending a node of a
reversed one.  A word's node pairs around each of its letters, and between
them, go into one dictionary.  Two words that share a pair around a letter
differ in that letter alone; a word whose pair between letters is another's
pair around a letter lacks just that letter.  So near words meet in a plain
grouping by two numbers, whatever the size of the vocabulary.

A node's number is a 64-bit hash of the letters on its path, so tasks agree on
it without a common table.  The words of each pair found are compared in the
end, and numbers that are equal by chance do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import mixed
from pricelens.session import checkpoint_root, work_dir

#: A word is a run of these: letters A to Z and the accented letters of western Europe.
LETTER = r"[A-Za-z\x{C0}-\x{FF}]"
#: Letters in a word, and times it stands in the corpus, at least.
LETTERS, TIMES = 7, 2
#: How many times more frequent the usual form is than a variant.
RATIO = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)


def document_words(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """``doc_id, word``: a row per run of at least ``letters`` letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{letters},}}+"), F.lit(0))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower.alias("word"))


def _numbers(codes: np.ndarray) -> np.ndarray:
    """The node after none, one, two ... letters of each word; the words, one per row, are of one length."""
    steps = np.cumprod(np.full(codes.shape[1], _STEP))
    path = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum(mixed(codes + np.uint64(1)) * steps, axis=1, out=path[:, 1:])
    return mixed(path + np.arange(path.shape[1], dtype=np.uint64)).view(np.int64)


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per pair of nodes with nothing (``left_out`` 0) or one letter (1, or 2 if its right neighbour is equal) between."""
    for batch in batches:
        ids, words = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        lengths = np.array([len(word) for word in words])
        for n in np.unique(lengths).tolist():
            for at in np.array_split(np.flatnonzero(lengths == n), max(1, int((lengths == n).sum()) * n >> 16)):
                codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), n).astype(np.uint64)
                prefix, suffix = _numbers(codes), _numbers(codes[:, ::-1])[:, ::-1]
                same = np.zeros((len(at), n), np.int8)
                same[:, :-1] = codes[:, 1:] == codes[:, :-1]
                for p, s, left_out in ((prefix, suffix, np.zeros((len(at), n + 1), np.int8)), (prefix[:, :-1], suffix[:, 1:], same + np.int8(1))):
                    yield pa.record_batch({
                        "prefix": p.ravel(), "suffix": s.ravel(), "id": np.repeat(ids[at], p.shape[1]), "left_out": left_out.ravel()
                    })


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``: ids of words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct words and their ``id``.  The words that share a pair
    of nodes differ in one letter only, so a group is never larger than the
    alphabet plus one.
    """
    pairs = words.select("id", "word").mapInArrow(_node_pairs, "prefix long, suffix long, id long, left_out byte")
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "left_out")).alias("members")).where("size(members) > 1")
    both = groups.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    # Of equal neighbouring letters only the last counts as left out, so that each pair of words is found once.
    replaced = (F.col("a.left_out") > 0) & (F.col("b.left_out") > 0)
    inserted = F.col("a.left_out") + F.col("b.left_out") == 1
    both = both.where((F.col("a.id") != F.col("b.id")) & (replaced | inserted)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    for side in ("a", "b"):
        both = both.join(words.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}")), side)
    return both.where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where the forms ``id, form`` lead to in the end; each step leads to a more frequent word."""
    checkpoint_root(forms.sparkSession)
    roots = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("id", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def group_variants(words: DataFrame, letters: int = LETTERS, times: int = TIMES, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words``.

    ``words`` has a row per occurrence in its column ``word``; NULL, words of
    fewer than ``letters`` letters and those that stand less than ``times``
    times are left out, and other columns are not read.  ``n`` counts the
    occurrences and ``n_near`` the near words.  ``form`` is the most frequent
    near word (ties: the smallest) if it stands ``ratio`` times as often or
    more, else NULL; ``root`` is where the forms lead to, the word itself if it
    has none.
    """
    spark = words.sparkSession
    path = work_dir(spark, "vocabulary")
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)
    counts.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    words = spark.read.parquet(path)

    other = words.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("less"), "word", F.col("id").alias("form")).alias("other"))
    near = near_words(words).join(other, "b").groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    path = work_dir(spark, "near-words")
    words.join(near, "id", "left").withColumn("usual", -F.col("best.less") >= ratio * F.col("n")).write.parquet(path)
    words = spark.read.parquet(path)

    roots = _roots(words.where("usual").select("id", F.col("best.form").alias("form")))
    roots = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return words.join(roots, "id", "left").select(
        "word", F.when(F.col("usual"), F.col("best.word")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("usual"), -F.col("best.less")).alias("form_n"),
    )
