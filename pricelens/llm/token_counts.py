"""Count the tokens of texts with a public tokenizer's own library.

Spark deals the texts out by file size; inside a task they are encoded a batch
of about equally many characters at a time, and only the counts leave it.  A
long text is cut where the tokenizer never joins what stands on both sides, so
that no batch grows with the longest text and the counts stay exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Characters in a piece of a long text, and in a batch given to the tokenizer.
PIECE, BATCH = 1 << 13, 1 << 20
#: Tokens beyond which a document is over the limit.
LIMIT = 4096

Encoder = tuple[Callable[[list[str]], list[int]], Callable[[str], Iterator[str]], int]


def _pieces(text: str, next_cut: Callable[[str, int], int], guard: str = "") -> Iterator[str]:
    """The text in pieces of about ``PIECE`` characters; all but the first follow a ``guard``."""
    start = 0
    while len(text) - start > PIECE:
        stop = next_cut(text, start + PIECE)
        yield (guard if start else "") + text[start:stop]
        start = stop
    if start < len(text) or not text:
        yield (guard if start else "") + text[start:]


def _sentencepiece(model: bytes) -> Encoder:
    """Cut between two characters that stand side by side in no piece of the vocabulary.

    The library puts a space before each text.  Later pieces begin with a line
    break, which keeps that space apart, and its tokens are taken off again.
    That holds for models that leave characters as they are and have no piece
    with a line break; with others, texts are not cut.
    """
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    vocabulary = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    joined = {piece[i : i + 2].replace("▁", " ") for piece in vocabulary for i in range(len(piece) - 1)}

    def next_cut(text: str, at: int) -> int:
        while at < len(text) and text[at - 1 : at + 1].replace("▁", " ") in joined:
            at += 1
        return at

    sample = "\na  １ﬁéé "
    plain = library.normalize(sample).removeprefix("▁") == sample.replace(" ", "▁") and not any("\n" in piece for piece in vocabulary)
    return (
        lambda texts: [len(ids) for ids in library.encode(texts, num_threads=1)],
        lambda text: _pieces(text, next_cut, "\n") if plain else iter([text]),
        len(library.encode("\n")),
    )


def _tokenizers(model: bytes) -> Encoder:
    """Cut before a space between two letters, if the tokenizer always parts words there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(model)
    library.no_truncation()
    library.no_padding()
    between_words = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

    def next_cut(text: str, at: int) -> int:
        found = between_words.search(text, at)
        return found.start() if found else len(text)

    parts = library.pre_tokenizer is not None and len(library.pre_tokenizer.pre_tokenize_str("a b")) > 1
    return (
        lambda texts: [len(encoding) for encoding in library.encode_batch_fast(texts, add_special_tokens=False)],
        lambda text: _pieces(text, next_cut) if parts else iter([text]),
        0,
    )


def _batches(texts: Iterable[str | None], cut: Callable[[str], Iterator[str]]) -> Iterator[tuple[list[int], list[bool], list[str]]]:
    """Pieces of the texts, ``BATCH`` characters at a time: whose they are, whether they go on a text, and the pieces."""
    owners, later, pieces, size = [], [], [], 0
    for owner, text in enumerate(texts):
        for k, piece in enumerate(cut(text or "")):
            owners.append(owner)
            later.append(k > 0)
            pieces.append(piece)
            size += len(piece)
            if size >= BATCH:
                yield owners, later, pieces
                owners, later, pieces, size = [], [], [], 0
    if pieces:
        yield owners, later, pieces


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer`` is a file on the driver: ``.model`` for sentencepiece or
    ``.json`` for tokenizers.  No begin or end token is added, and special
    strings inside a text are treated as the library does by default.  A NULL
    text counts as empty.  Ids may be NULL or repeated; other columns of
    ``docs`` are neither read nor returned.
    """
    load = {".model": _sentencepiece, ".json": _tokenizers}[os.path.splitext(tokenizer)[1]]
    with open(tokenizer, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, cut, guard = load(model.value)
        for batch in batches:
            ids, texts = batch.columns
            n_tokens = np.zeros(len(texts), np.int64)
            for owners, later, pieces in _batches((text.as_py() for text in texts), cut):
                np.add.at(n_tokens, owners, np.array(lengths(pieces)) - guard * np.array(later))
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.record_batch({"doc_id": ids, "n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit})

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The token count of each document, by default with ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), tokenizer)
