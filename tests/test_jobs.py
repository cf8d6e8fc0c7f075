"""Jobs that store tables: export append law, dashboard refreshes, whole analysis and exploration."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysight.operators import models, reports
from paysight.plans import dashboards, loading, modeling
from paysight.schema import COLUMN_NAMES
from paysight.settings import workspace
from paysight.sources.csv_files import write_transactions
from paysight.sources.store import VersionedTables
from paysight.sources.tables import read_transactions
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_export_keeps_every_row_and_appends_again(spark, tmp_path):
    tx = read_transactions(spark, data_dir("odd"))
    got = loading.export_transactions(spark, data_dir("odd"))
    assert got.schema == tx.schema
    assert_same_rows(got.collect(), tx.collect(), places=9)
    target = str(tmp_path / "target")
    write_transactions(tx, target)
    write_transactions(tx, target)
    twice = spark.read.parquet(target)
    assert twice.count() == 2 * tx.count()
    assert twice.groupBy(*COLUMN_NAMES).count().where("count % 2 = 1").count() == 0


def test_overview_refresh_replaces_all_tables_together(spark):
    folder = data_dir("sf0.01")
    headline = dashboards.refresh_overview_dashboard(spark, folder).first()
    kpis = reports.overview_kpis(read_transactions(spark, folder)).first()
    assert tuple(headline) == tuple(kpis)
    page = VersionedTables(spark, f"{workspace(spark)}/dashboards/overview")
    before = page.versions()
    dashboards.refresh_overview_dashboard(spark, folder)
    assert len(page.versions()) == len(before) + 1
    for name in ("fraud_rate_by_category", "fraud_rate_by_hour"):
        assert page.read(name).agg(F.sum("total")).first()[0] == headline.total


def test_dashboard_pages_hold_the_same_figures_as_the_reports(spark):
    for folder in ("sf0.01", "odd"):
        tx, day = read_transactions(spark, data_dir(folder)), F.lit("2026-06-30").cast("date")
        pages = reports.overview_page(tx) | reports.deep_dive_page(tx, day)
        want = {
            "headline": reports.overview_kpis(tx), "fraud_rate_by_category": reports.fraud_rate_by_category(tx),
            "fraud_rate_by_hour": reports.fraud_rate_by_hour(tx), "fraud_rate_by_gender": reports.fraud_rate_by_gender(tx),
            "fraud_rate_by_age_group": reports.fraud_rate_by_age_group(tx, day),
            "amount_stats_by_label": reports.amount_stats_by_label(tx).orderBy("is_fraud"),
        }
        pages["amount_stats_by_label"] = pages["amount_stats_by_label"].orderBy("is_fraud")
        assert {name: page.collect() for name, page in pages.items()} == {name: df.collect() for name, df in want.items()}
    assert reports.overview_page(tx.limit(0))["headline"].collect() == reports.overview_kpis(tx.limit(0)).collect()


def test_deep_dive_refresh_stores_its_page(spark):
    got = dashboards.refresh_deep_dive_dashboard(spark, data_dir("sf0.01"))
    want = reports.amount_stats_by_label(read_transactions(spark, data_dir("sf0.01")))
    assert_same_rows(got.collect(), want.collect(), places=9)


def test_whole_analysis_and_exploration_store_their_tables(spark):
    folder = data_dir("sf0.01")
    analysis = {r.table: r.rows for r in dashboards.run_fraud_sql_analysis(spark, folder).collect()}
    assert analysis["volume_by_hour"] == 25 and analysis["spending_spikes"] == 20
    counts = analysis["check_loaded_counts"]
    assert counts == 1 and analysis["previous_amounts"] > read_transactions(spark, folder).count()
    explored = {r.table: r.rows for r in dashboards.explore_fraud_patterns(spark, folder).collect()}
    tx = read_transactions(spark, folder)
    assert explored["exploration_rows"] == tx.count()
    assert explored["hourly_rate_series"] == reports.hourly_rate_series(tx).count()
    assert explored["amount_box_stats"] == 2


def test_logistic_accuracy_matches_a_count_over_its_scores(spark):
    # The split and the fit are deterministic, so a second run reproduces the job's model.
    folder = data_dir("sf0.001")
    run = modeling.ModelingRun(spark, folder)
    scored = models.score(run.logistic, run.standardized, models.LOGISTIC, keep=("is_test",)).collect()
    want = {}
    for split in (False, True):
        rows = [r for r in scored if r.is_test == split]
        want["test" if split else "train"] = sum(r.prediction == r.label for r in rows) / len(rows)
    got = {r.split: r.accuracy for r in modeling.logistic_accuracy(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
