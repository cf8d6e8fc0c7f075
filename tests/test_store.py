"""Versioned table sets and write-once outputs: all-or-nothing replacement, idempotent steps."""

from __future__ import annotations

import pytest

from paysight.sources.store import VersionedTables, append_rows, read_rows, write_once


def test_a_version_without_its_marker_stays_invisible(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "page"))
    first = spark.createDataFrame([(1,)], "x int")
    tables.commit({"a": first, "b": first})
    # A refresh that stopped after writing one table: its folder exists, its marker does not.
    spark.createDataFrame([(2,)], "x int").write.parquet(str(tmp_path / "page" / "v=000002" / "a"))
    assert tables.versions() == [1]
    assert [r.x for r in tables.read("a").collect()] == [1]
    tables.commit({"a": spark.createDataFrame([(3,)], "x int"), "b": first})
    assert tables.versions() == [1, 3]
    assert [r.x for r in tables.read("a").collect()] == [3]


def test_write_once_skips_a_completed_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_once(spark.createDataFrame([(1,), (2,)], "x int"), path)
    write_once(spark.createDataFrame([(1,), (2,)], "x int"), path)
    assert spark.read.parquet(path).count() == 2


def test_a_write_that_stops_half_way_leaves_nothing(spark, tmp_path):
    good = spark.range(4).toDF("x")
    broken = spark.range(8, numPartitions=8).selectExpr("if(id = 7, raise_error('stopped'), id) AS x").selectExpr("cast(x AS bigint) AS x")
    append_rows(good, f"{tmp_path}/table")
    for write in (lambda: append_rows(broken, f"{tmp_path}/table"), lambda: write_once(broken, f"{tmp_path}/out")):
        with pytest.raises(Exception, match="stopped"):
            write()
    # Files of a write that was cut off, with rows in them, under the name that writes use until their end.
    good.write.parquet(f"{tmp_path}/table/_rows-cut")
    append_rows(good, f"{tmp_path}/table")
    write_once(good, f"{tmp_path}/out")
    assert read_rows(spark, f"{tmp_path}/table").count() == 8
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
