"""Streaming jobs over payments arriving in several files, out of order, with a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysight.operators import cards, reports
from paysight.sources import loading
from paysight.sources.tables import read_table, read_transactions
from paysight.streaming import loads
from paysight.streaming import reports as sreports
from paysight.streaming import spikes
from paysight.streaming.sources import payment_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _arrivals(spark, tmp_path, parts=5):
    """The payment table cut into files that arrive newest first, so late rows come last."""
    tx = read_transactions(spark, data_dir("odd"))
    source = tmp_path / "arrivals"
    ranked = tx.withColumn("_part", F.pmod(F.xxhash64("trans_num", "amt"), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(source / f"part{parts - i:02d}"))
    return tx, str(source / "part*")


def test_streamed_reports_equal_batch_reports(spark, tmp_path):
    tx, source = _arrivals(spark, tmp_path)
    stream = payment_stream(spark, source, files_per_batch=1)
    got = sreports.run_report(spark, sreports.category_fraud_rate(stream), str(tmp_path / "cat")).collect()
    assert_same_rows(got, reports.fraud_rate_by_category(tx).collect())
    stream = payment_stream(spark, source, files_per_batch=2)
    got = sreports.run_report(spark, sreports.fraud_kpis(stream), str(tmp_path / "kpi")).collect()
    assert_same_rows(got, reports.overview_kpis(tx).collect())


def test_streamed_spikes_place_late_rows_by_time_and_survive_a_restart(spark, tmp_path):
    tx, source = _arrivals(spark, tmp_path)
    folder = str(tmp_path / "spikes")
    first = str(tmp_path / "arrivals" / "part0[12]")
    spikes.spike_stream(spark, first, folder, files_per_batch=1, rows_per_segment=40)
    got = spikes.spike_stream(spark, source, folder, files_per_batch=1, rows_per_segment=40).collect()
    assert_same_rows(got, cards.all_spending_spikes(tx).collect())


def test_streamed_spikes_for_payments_in_time_order_with_a_late_file(spark, tmp_path):
    tx = read_transactions(spark, data_dir("sf0.01"))
    source = tmp_path / "ordered"
    late = F.pmod(F.xxhash64("trans_num"), F.lit(20)) == 0
    months = sorted({r.m for r in tx.select(F.trunc(F.col("trans_date_trans_time").cast("date"), "month").alias("m"))
                     .distinct().collect() if r.m is not None})
    month = F.trunc(F.col("trans_date_trans_time").cast("date"), "month")
    for i, m in enumerate(months):
        tx.where((month == m) & ~late).coalesce(1).write.parquet(str(source / f"f{i:02d}"))
    tx.where(late | F.col("trans_date_trans_time").isNull()).coalesce(1).write.parquet(str(source / "f99"))
    got = spikes.spike_stream(spark, str(source / "f*"), str(tmp_path / "spikes"), files_per_batch=3)
    assert_same_rows(got.collect(), cards.all_spending_spikes(tx).collect())


def test_receptions_split_over_micro_batches_load_whole(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.01"), "payment_feed")
    # Lines in reception-time order, cut into seven files of consecutive lines: file edges
    # fall inside receptions, so receptions straddle micro-batches.
    ordered_ids = [r.line_id for r in feed.orderBy("received_at", "file_name", "line_no").select("line_id").collect()]
    size = len(ordered_ids) // 7 + 1
    source = tmp_path / "feed"
    for i in range(7):
        chunk = ordered_ids[i * size:(i + 1) * size]
        feed.where(F.col("line_id").isin(chunk)).coalesce(1).write.parquet(str(source / f"f{i}"))
    folder = str(tmp_path / "load")
    loads.load_stream(spark, str(source / "f[0-3]"), folder)
    got = loads.load_stream(spark, str(source / "f*"), folder, complete=True)
    want = loading.resume_load(feed, str(tmp_path / "batch"), str(tmp_path / "batch_target"))
    assert_same_rows(got.collect(), want.collect())


def test_streamed_load_equals_the_batch_resume_load(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.01"), "payment_feed")
    source = tmp_path / "feed"
    times = sorted({r.received_at for r in feed.select("received_at").distinct().collect()})
    for i, chunk in enumerate([times[: len(times) // 2], times[len(times) // 2:]]):
        feed.where(F.col("received_at").isin(chunk)).coalesce(1).write.parquet(str(source / f"f{i}"))
    folder = str(tmp_path / "load")
    loads.load_stream(spark, str(source / "f0"), folder)
    got = loads.load_stream(spark, str(source / "f*"), folder, complete=True)
    want = loading.resume_load(feed, str(tmp_path / "batch"), str(tmp_path / "batch_target"))
    assert_same_rows(got.collect(), want.collect())
