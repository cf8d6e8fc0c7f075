"""Feed validation against an independent Python CSV reader; load, resume, merge and export laws."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from paysight.schema import COLUMN_NAMES, TEXT_LIMITS, TRANSACTION_COLUMNS
from paysight.sources import loading
from paysight.sources.tables import read_table, read_transactions
from tests.conftest import data_dir


def _split_csv(text):
    """Fields of one CSV record as (value, quoted) pairs, or None when malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append(("".join(buf), True))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and text[j] not in ',"\r\n':
                j += 1
            if j < n and text[j] != ",":
                return None
            fields.append((text[i:j], False))
            if j == n:
                return fields
            i = j + 1


def _valid_value(value, dtype):
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return False
        bits = 31 if dtype == "int" else 63
        return -(2**bits) <= int(value) < 2**bits
    if dtype == "timestamp_ntz":
        try:
            dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            return re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value) is not None
        except ValueError:
            return False
    if dtype == "date":
        try:
            dt.datetime.strptime(value, "%Y-%m-%d")
            return re.fullmatch(r"\d{4}-\d{2}-\d{2}", value) is not None
        except ValueError:
            return False
    if dtype == "boolean":
        return value.lower() in ("0", "1", "true", "false")
    if dtype.startswith("decimal("):
        precision, scale = (int(v) for v in dtype[8:-1].split(","))
        m = re.fullmatch(r"[+-]?([0-9]+)(?:\.([0-9]+))?", value)
        if not m:
            return False
        whole, frac = m.group(1), m.group(2) or ""
        try:
            Decimal(value)
        except InvalidOperation:
            return False
        return len(frac) <= scale and len(whole.lstrip("0")) <= precision - scale
    return True


def python_line_valid(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return False
    fields = _split_csv(text)
    if fields is None or len(fields) != 23:
        return False
    for (value, quoted), (name, dtype) in zip(fields, TRANSACTION_COLUMNS):
        if value == "" and not quoted:
            continue
        if not _valid_value(value, dtype):
            return False
        if name in TEXT_LIMITS and len(value) > TEXT_LIMITS[name]:
            return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_verdicts_match_a_python_reader(spark, folder):
    feed = read_table(spark, data_dir(folder), "payment_feed")
    got = {r.line_id: r.is_valid for r in loading.validate_lines(feed).collect()}
    want = {r.line_id: python_line_valid(r.line) for r in feed.where("line_no > 1").collect()}
    assert got == want


def test_load_keeps_whole_valid_receptions_only(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.01"), "payment_feed")
    rows, rejected = loading.load_files(feed, str(tmp_path / "run"), str(tmp_path / "payments"))
    lines = feed.where("line_no > 1").collect()
    bad = {(r.file_name, r.received_at) for r in lines if not python_line_valid(r.line)}
    expected = sum(1 for r in lines if (r.file_name, r.received_at) not in bad)
    assert rows.count() == expected
    assert {(r.file_name, r.received_at) for r in rejected.collect()} == bad


def test_resume_after_a_stop_gives_the_same_table(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.01"), "payment_feed")
    once = loading.resume_load(feed, str(tmp_path / "a"), str(tmp_path / "one"))
    times = sorted({r.received_at for r in feed.select("received_at").collect()})
    cut = times[len(times) // 2]
    target = str(tmp_path / "two")
    loading.resume_load(feed.where(F.col("received_at") <= cut), str(tmp_path / "b"), target)
    loading.resume_load(feed, str(tmp_path / "c"), target)
    again = loading.resume_load(feed, str(tmp_path / "d"), target)
    def key(row):
        return tuple(str(v) for v in row)

    assert sorted(map(key, again.collect())) == sorted(map(key, once.collect()))


def test_merge_replaces_fed_ids_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.01")
    stored = read_transactions(spark, folder)
    staged, _, _ = loading.stage(read_table(spark, folder, "payment_feed"), str(tmp_path / "s"))
    merged = loading.merge_records(stored, staged)
    twice = loading.merge_records(merged, staged)
    fed = {r.trans_num for r in staged.select("trans_num").distinct().collect()}
    rows = merged.select(*COLUMN_NAMES).collect()
    per_id = {}
    for r in rows:
        per_id[r.trans_num] = per_id.get(r.trans_num, 0) + 1
    assert all(per_id[t] == 1 for t in fed)
    untouched = stored.where(~F.col("trans_num").isin(list(fed))).count()
    assert len(rows) == untouched + len(fed)
    assert sorted(map(str, twice.collect())) == sorted(map(str, rows))
