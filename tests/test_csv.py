import datetime as dt
import os
import re
import subprocess
import sys
import tempfile

import pytest

from pricelens.plans import jobs
from pricelens.schemas import OBSERVATION_COLUMNS
from pricelens.sources import tables

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT = re.compile(r"^[+-]?[0-9]+$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
NULLS = {"", "NA", "N/A", "nan", "null"}


def split_line(s):
    fields, cur, quoted = [], [], False
    for ch in s:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(None if f in NULLS else f)
    return out


def number(text, pattern, kind):
    if text is None:
        return None, False
    t = text.strip(" ")
    if not pattern.match(t):
        return None, True
    return kind(t), False


def valid_time(t):
    if t is None or not TIME.match(t):
        return False
    try:
        dt.datetime.fromisoformat(t)
        return True
    except ValueError:
        return False


def brute_force(rows):
    """Parse (file_name, line_no, line) rows the slow, obvious way."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    scanned, loaded = [], []
    for f, lines in files.items():
        lines.sort()
        clean = [(n, l.lstrip("﻿") if n == 1 else l) for n, l in lines]
        clean = [(n, l[:-1] if l.endswith("\r") else l) for n, l in clean]
        header = [h.strip() for h in clean[0][1].split(",")] if clean and clean[0][0] == 1 else None
        for n, l in clean:
            if n == 1 or l == "":
                continue
            vals = split_line(l)
            if header is None or sorted(header) != sorted(OBSERVATION_COLUMNS) or len(vals) != 9:
                continue
            rec = dict(zip(header, vals))
            bad = False
            for c, pat, kind in (("price", DEC, float), ("base_price", DEC, float), ("rating", DEC, float), ("review_count", INT, int)):
                rec[c], failed = number(rec[c], pat, kind)
                bad = bad or failed
            row = (f, n, *[rec[c] for c in OBSERVATION_COLUMNS])
            scanned.append(row)
            if not bad and rec["product_id"] is not None and valid_time(rec["scraped_at"]):
                loaded.append(row)
    return scanned, loaded


ODD_ROWS = [
    # Made-up observations with quotes, commas, spaces, accents, CJK and NULLs.
    ("ID--0001", 'Screen 27" "Pro", matte', "Monitors ", 199.99, 200.0, 4.5, 10, "2026-03-02 00:00:00", "shop"),
    ("ID--0002", "  spaced  name ", None, None, None, None, None, "2026-03-02 00:00:00.000001", "shop"),
    ("ID--0003", "", "", 0.1 + 0.2, 1e-7, 3.3, 0, "2026-03-02 23:59:59.999999", "shop"),
    ("ID--0004", "Café 東京 NA", "NA", 1234567.891, 0.0, 1.0, 9, "2026-03-03 10:00:00", "N/A"),
    ("ID--0004", "Café 東京 NA", "NA", 1234567.891, 0.0, 1.0, 9, "2026-03-03 10:00:00", "N/A"),
]


def test_replace_table_survives_new_session(spark, tmp_path, small_dir):
    obs = tables.read_observations(spark, small_dir)
    location = str(tmp_path / "raw_products")
    assert tables.replace_table(obs, "rt_raw_products", location).collect()[0].row_count == obs.count()
    assert tables.replace_table(obs.limit(10), "rt_raw_products", location).collect()[0].row_count == 10
    refreshes = sorted(os.listdir(location))
    assert len(refreshes) == 2 and tables.current_refresh(spark, location).endswith(refreshes[-1])
    assert spark.read.parquet(os.path.join(location, refreshes[0])).count() == obs.count()
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pricelens.session import build_session\n"
        "from pricelens.sources import tables\n"
        "s = build_session('local[1]')\n"
        "assert tables.register_table(s, 'rt_raw_products', %r)\n"
        "print(s.table('rt_raw_products').count())\n"
    ) % (os.path.dirname(os.path.dirname(os.path.abspath(__file__))), location)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().splitlines()[-1] == "10", out.stderr[-2000:]


# Made-up observations whose names hold every kind of line break, next to quotes and commas.
BREAKS = ['two\nlines', 'a "quoted"\n\nword', '\n', '"\n"', 'win\r\ndows', 'old\rmac', 'ends\r', '\n,"', 'plain', None, '', '"', '""', 'x\n' * 50, 'say ""\r\n""']


def test_load_reports_counts_and_keeps_one_carriage_return(spark, tmp_path):
    # Made-up export: two good lines, one with a carriage return too many and two that can't be loaded.
    lines = [",".join(OBSERVATION_COLUMNS), "P1,a,c,1.5,2,4,3,2026-03-02 00:00:00,s\r", "P2,b,c,1.5,2,4,3,2026-03-02 00:00:00,s\r\r", "P3,b", ",b,c,1,2,4,3,2026-03-02 00:00:00,s", ""]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines), newline="")
    location = str(tmp_path / "raw")
    for run in (1, 2):
        loaded = jobs.load_observations_csv_job(spark, str(tmp_path / "in"), "reported_raw", location)
        assert sorted((r.line_no, r.product_id, r.source) for r in loaded.collect()) == [(2, "P1", "s"), (3, "P2", "s\r")]
        assert [(r.table_name, r.stored_rows, r.rejected_lines) for r in jobs.load_reports(spark, location).collect()] == [("reported_raw", 2, 2)] * run
    assert spark.table("reported_raw").columns == OBSERVATION_COLUMNS and spark.table("reported_raw").count() == 2
    rejected = spark.read.parquet(f"{location}_load").where("outcome = 'rejected'")
    assert sorted({(r.line_no, r.reason) for r in rejected.collect()}) == [(4, "field_count"), (5, "missing_product_id")]
    spark.sql("DROP TABLE reported_raw")
