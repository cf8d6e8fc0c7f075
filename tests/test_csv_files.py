"""Payment CSV files: quoting and NULL rules, failure on bad rows, and an exact round trip."""

from __future__ import annotations

import pytest

from paysight.schema import COLUMN_NAMES
from paysight.sources.csv_files import read_payment_csv, write_payment_csv
from paysight.sources.tables import read_transactions
from tests.compare import assert_same_rows
from tests.conftest import data_dir

HEADER = ",".join(COLUMN_NAMES)


def _record(**over):
    # Made-up payment values for the test.
    values = {
        "idx": "1", "trans_date_trans_time": "2026-01-02 03:04:05", "cc_num": "4000000000000002",
        "merchant": "m", "category": "c", "amt": "1.50", "first": "A", "last": "B", "gender": "F",
        "street": "s", "city": "x", "state": "OR", "zip": "01234", "lat": "45.000001", "long": "-120.5",
        "city_pop": "10", "job": "j", "dob": "2000-02-29", "trans_num": "t", "unix_time": "1767323045",
        "merch_lat": "45.1", "merch_long": "-120.4", "is_fraud": "1",
    }
    values.update(over)
    return ",".join(values[c] for c in COLUMN_NAMES)


def test_quoting_labels_and_empty_fields(spark, tmp_path):
    lines = [HEADER,
             _record(trans_num="a", merchant='"say ""hi"", ok"', is_fraud="1"),
             _record(trans_num="b", merchant='""', category="", is_fraud="0"),
             _record(trans_num="c", is_fraud="TRUE")]
    (tmp_path / "p.csv").write_text("\n".join(lines) + "\n")
    rows = {r.trans_num: r for r in read_payment_csv(spark, str(tmp_path / "p.csv")).collect()}
    assert rows["a"].merchant == 'say "hi", ok' and rows["a"].is_fraud is True and rows["a"].zip == "01234"
    assert rows["b"].merchant == "" and rows["b"].category is None and rows["b"].is_fraud is False
    assert rows["c"].is_fraud is True


@pytest.mark.parametrize("bad", [_record(amt="abc"), _record(state="Oregon"), _record(dob="2001-13-01"),
                                 _record(is_fraud="maybe"), _record(amt="1.505")])
def test_a_bad_value_fails_the_read(spark, tmp_path, bad):
    (tmp_path / "p.csv").write_text("\n".join([HEADER, _record(), bad]) + "\n")
    with pytest.raises(Exception):
        read_payment_csv(spark, str(tmp_path / "p.csv")).collect()


def test_lenient_read_reports_the_reason(spark, tmp_path):
    (tmp_path / "p.csv").write_text("\n".join([HEADER, _record(), _record(state="Oregon")]) + "\n")
    rows = read_payment_csv(spark, str(tmp_path / "p.csv"), fail_fast=False).collect()
    assert sorted(r.reason or "" for r in rows) == ["", "state longer than 5 characters"]


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    # Made-up records; some streets hold line breaks, quotes, commas and blank lines.
    streets = ["s", "a\nb", "a\r\nb", 'x "y"\n\n, z', "\n", "two\n\n\nbreaks", '""\n"']
    rows = [(str(n), streets[n % 7] if n % 3 else "plain") for n in range(3000)]
    lines = [HEADER.replace("idx", '"id\nx"'), *(_record(trans_num=n, street='"' + s.replace('"', '""') + '"') for n, s in rows)]
    (tmp_path / "p.csv").write_bytes("\n".join([*lines, ""]).encode())
    (tmp_path / "q.csv").write_bytes("\r\n".join([HEADER, "", _record(trans_num="last")]).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        got = read_payment_csv(spark, str(tmp_path), multi_line=True).select("trans_num", "street").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, got)) == sorted([*rows, ("last", "s")])


@pytest.mark.parametrize("bad", [_record(street='"open'), _record(amt="abc"), "1,2", _record(street='"a"b"c"')])
def test_a_bad_record_stops_a_load_with_line_breaks(spark, tmp_path, bad):
    (tmp_path / "p.csv").write_text("\n".join([HEADER, _record(), bad, *[_record()] * 700]) + "\n")
    with pytest.raises(Exception):
        read_payment_csv(spark, str(tmp_path / "p.csv"), multi_line=True).collect()


def test_round_trip_is_exact(spark, tmp_path):
    tx = read_transactions(spark, data_dir("odd"))
    write_payment_csv(tx, str(tmp_path / "out"))
    back = read_payment_csv(spark, str(tmp_path / "out"), multi_line=True)
    assert back.schema == tx.schema
    assert_same_rows(back.collect(), tx.collect(), places=9)


def test_a_record_is_parsed_once_for_all_its_columns(spark, tmp_path):
    (tmp_path / "p.csv").write_text("\n".join([HEADER, _record()]) + "\n")
    rows = read_payment_csv(spark, str(tmp_path / "p.csv"), multi_line=True)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") <= 2  # once for records of one line, once for longer ones
