"""Behaviour of named jobs that a statement of their result rows does not show."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from gmpflow.plans import catalog, refresh
from gmpflow.sources import tables
from gmpflow.sources.payloads import feed_records
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def without_vix(spark, tmp_path_factory):
    """A copy of the smallest tables whose master lacks current_vix."""
    root = tmp_path_factory.mktemp("tables")
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "ipo_master.parquet" and os.path.isfile(os.path.join(source, name)):
            shutil.copyfile(os.path.join(source, name), root / name)
    spark.read.parquet(os.path.join(source, "ipo_master.parquet")).drop("current_vix").write.parquet(str(root / "ipo_master.parquet"))
    return str(root)


def test_an_absent_column_is_reported_and_stops_scoring(spark, without_vix):
    checks = {r.check for r in catalog.audit_zero_values(spark, without_vix).collect()}
    assert "current_vix_missing" in checks and "current_vix_zero" not in checks
    with pytest.raises(Exception, match="current_vix"):
        catalog.score_upcoming(spark, without_vix).collect()


def test_a_feed_filter_reaches_the_payload_scan(spark, capsys):
    feed_records(tables.read_payloads(spark, data_dir("sf0.001"))).where(F.col("feed") == "premium").explain()
    assert "EqualTo(feed,premium)" in capsys.readouterr().out


def test_a_refresh_writes_its_summaries(spark, tmp_path):
    root, state = data_dir("sf0.001"), str(tmp_path)
    read = (tables.read_payloads, tables.read_bars, tables.read_master, tables.read_history)
    result = refresh.refresh(spark, *(f(spark, root) for f in read), catalog.AS_OF, state)
    assert result["summary"].count() == 1 and result["changes"].count() == 1
    assert len(list((tmp_path / "summaries").glob("*/run=*/_SUCCESS"))) == 2
