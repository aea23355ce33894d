"""Plain Python versions that the operators are compared with."""

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def texts_of(folder, table, key):
    import os

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return [(r[key], r["text"]) for r in rows]
