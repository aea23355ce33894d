"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id, text, lang,
source, n_chars``), pages or embeddings, and a thin job that applies it to the
table in a folder and returns one row per document, page or query.
"""
