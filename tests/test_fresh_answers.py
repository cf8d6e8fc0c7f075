"""Answers follow the data: no query leaves a cached table behind, and jobs go on in their target."""

from __future__ import annotations

import duckdb
import pytest

from paysight.plans import loading, reports, scores, streams
from paysight.sources.tables import read_table, read_transactions
from paysight.streaming import loads
from tests.compare import assert_same_rows
from tests.conftest import data_dir

AFFECTED = {
    "card_transactions": [reports.amount_box_stats, reports.amount_outliers, reports.card_profiles, reports.spike_fraud_share],
    "model_scores": [scores.score_roc_auc, scores.compare_scored_models],
}


@pytest.mark.parametrize("table", AFFECTED)
def test_a_second_call_sees_an_added_file(spark, tmp_path, table):
    both = tmp_path / "both" / f"{table}.parquet"
    grown = tmp_path / "grown" / f"{table}.parquet"
    both.mkdir(parents=True)
    grown.mkdir(parents=True)
    parts = [f"{data_dir(name)}/{table}.parquet" for name in ("sf0.001", "odd")]
    for k, part in enumerate(parts):
        duckdb.sql(f"COPY (SELECT * FROM '{part}') TO '{both}/{k}.parquet'")
    duckdb.sql(f"COPY (SELECT * FROM '{parts[0]}') TO '{grown}/0.parquet'")
    for query in AFFECTED[table]:
        query(spark, str(grown.parent)).collect()
    duckdb.sql(f"COPY (SELECT * FROM '{parts[1]}') TO '{grown}/1.parquet'")
    for query in AFFECTED[table]:
        assert_same_rows(query(spark, str(grown.parent)).collect(), query(spark, str(both.parent)).collect())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_feed_files_in_any_order_load_the_same_rows(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.01"), "payment_feed")
    times = sorted({r.received_at for r in feed.select("received_at").distinct().collect()})
    third = len(times) // 3
    source = tmp_path / "feed"
    for k, chunk in enumerate([times[2 * third:], times[:third], times[third: 2 * third]]):
        feed.where(feed.received_at.isin(chunk)).coalesce(1).write.parquet(str(source / f"f{k}"))
    got = loads.load_stream(spark, str(source / "f*"), str(tmp_path / "load"), files_per_batch=1, complete=True)
    assert_same_rows(got.collect(), loading.resume_payment_load(spark, data_dir("sf0.01")).collect())


def test_jobs_continue_in_their_target(spark, tmp_path):
    folder = data_dir("sf0.001")
    n = read_transactions(spark, folder).count()
    assert [loading.export_transactions(spark, folder, str(tmp_path / "export")).count() for _ in range(2)] == [n, 2 * n]
    for job in (loading.resume_payment_load, loading.merge_payment_feed, streams.stream_payment_load):
        first, second = (job(spark, folder, str(tmp_path / job.__name__)).collect() for _ in range(2))
        assert_same_rows(first, second)
