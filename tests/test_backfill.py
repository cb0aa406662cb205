"""Repairs, imports and features as of the listing eve, on small made-up tables with expected rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmpflow.operators import backfill
from gmpflow.plans import refresh, replay
from gmpflow.schemas import GMP_HISTORY, IPO_MASTER, MARKET_BARS
from tests.conftest import data_dir
from gmpflow.sources import tables

RECORDS = "payload_id long, pos int, feed string, report_id int, fetched_at timestamp_ntz, cells map<string,string>"


def day(n, hour=0):
    return dt.datetime(2025, 3, n, hour)


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (1, 0, "premium", 1, day(1), {"Name": "Acme", "Price": "90-100", "~Str_Listing": "2025-03-20", "Old": "x"}),
        (2, 0, "premium", 1, day(2), {"Name": "Acme", "Price": "90-110", "New": ""}),
        (2, 1, "premium", 1, day(2), {"Name": "Beta Ltd.", "Price": "-", "New": None}),
        (3, 0, "subscription", 2, day(1), {"Name": "Acme", "IPO Price": "95", "IPO Size": "&#8377; 40 Cr", "QIB": "0", "NII": "3", "RII": "4"}),
        (4, 0, "subscription", 2, day(3), {"Name": "Acme", "IPO Price": "96", "IPO Size": "-", "QIB": "0", "NII": "0", "RII": "0"}),
        (5, 0, "fund_sme", 3, day(4), {"Company Name": "Beta", "Total Issue Amount (Incl.Firm reservations) (Rs.cr.)": "12.5", "QIB (x)": "7x", "NII (x)": "1", "Retail (x)": "2"}),
        (6, 0, "price", 4, day(4), {"~IPO": "Beta", "Issue Price (Rs.)": "50 to 55"}),
    ]
    return spark.createDataFrame(rows, RECORDS)


def master(spark, *rows):
    base = dict.fromkeys((f.name for f in IPO_MASTER.fields), None)
    numbers = {f.name: 0.0 for f in IPO_MASTER.fields if f.dataType.simpleString() == "double"}
    full = [{**base, **numbers, "seq": i, "status": "Listed", "data_stage": "Early", "sector_bonus": 0, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in IPO_MASTER.fields) for r in full], IPO_MASTER)


def test_repair_fills_only_what_is_missing_from_the_best_source(spark, records):
    stored = master(
        spark,
        {"name": "Acme", "ipo_size_cr": 8377.0, "listing_date": "0.0"},
        {"name": "Beta", "issue_price": float("nan"), "status": "Upcoming"},
        {"name": "Gone", "ipo_size_cr": 8377.0, "data_stage": None},
        {"name": "Whole", "issue_price": 10.0, "ipo_size_cr": 5.0, "sub_nii": 1.0, "listing_date": "2025-01-01"},
    )
    repaired = backfill.repair_master(stored, records)
    columns = ["name", "issue_price", "ipo_size_cr", "sub_qib", "sub_nii", "sub_retail", "listing_date", "data_stage"]
    assert sorted(tuple(r) for r in repaired.select(columns).collect()) == [
        ("Acme", 110.0, 40.0, 0.0, 3.0, 4.0, dt.date(2025, 3, 20), "Early"),
        ("Beta", 55.0, 12.5, 7.0, 1.0, 2.0, None, "Mature"),
        ("Gone", 0.0, 0.0, 0.0, 0.0, 0.0, None, "Corrupted"),
        ("Whole", 10.0, 5.0, 0.0, 1.0, 0.0, dt.date(2025, 1, 1), "Early"),
    ]
    counts = {r.column: r.filled for r in backfill.fill_counts(repaired).collect()}
    assert counts == {"issue_price": 2, "ipo_size_cr": 2, "listing_date": 1, "sub_qib": 1, "sub_nii": 2, "sub_retail": 2}
    again = backfill.repair_master(repaired.drop("filled"), records)
    assert again.select(columns).exceptAll(repaired.select(columns)).isEmpty() and again.where(F.size("filled") > 0).isEmpty()


def test_listing_eve_features_ignore_the_listing_day(spark):
    stored = master(
        spark,
        {"name": "Acme", "issue_price": 100.0, "listing_price": 150.0, "sub_qib": 2.0, "gmp": 99.0, "listing_date": "2025-03-10"},
        {"name": "Quiet", "issue_price": 100.0, "listing_price": 90.0, "sub_qib": 2.0, "listing_date": "2025-03-10"},
        {"name": "Undated", "issue_price": 100.0, "listing_price": 90.0, "sub_qib": 2.0},
    )
    log = [(1, day(5, 12), "Acme NSE SME", 20.0), (2, day(6, 23), "Acme", 25.0), (3, day(9, 12), "Acme", 40.0), (4, day(9, 13), "Acme", None), (5, day(10), "Acme", 70.0)]
    history = spark.createDataFrame([(i, t, n, g, 0.0, 0.0, 0.0) for i, t, n, g in log], GMP_HISTORY)
    bars = [("NX50", dt.date(2025, 2, 7), 100.0), ("NX50", dt.date(2025, 3, 9), 110.0), ("NX50", dt.date(2025, 3, 10), 500.0), ("NXVOL", dt.date(2025, 3, 9), 15.0)]
    found = backfill.listing_eve_training_set(stored, history, spark.createDataFrame(bars, MARKET_BARS))
    rows = {r.name: (r.as_of, r.gmp, r.gmp_momentum, round(r.nifty_trend_30d, 6), r.current_vix, r.gain) for r in found.collect()}
    assert rows == {"Acme": (dt.date(2025, 3, 9), 40.0, 15.0, 0.1, 15.0, 50.0), "Quiet": (dt.date(2025, 3, 9), 0.0, 0.0, 0.1, 15.0, -10.0)}


def test_a_csv_master_is_imported_whole(spark, tmp_path):
    # Made-up rows; the columns stand in another order than in the stored master, and two are absent.
    text = 'Name,Issue_Price,Listing_Date,Status,Sector_Bonus\n"Acme, ""A"" & é\nSons",101.25,2025-03-10,Listed,1.0\n,nan,0.0,Upcoming,\nBeta BSE SME,x,,Upcoming,0\nBeta BSE SME,7,,Upcoming,0\n'
    (tmp_path / "master.csv").write_text(text, encoding="utf-8")
    rows = refresh.import_master_csv(spark, str(tmp_path / "master.csv"), str(tmp_path / "state")).orderBy("seq").collect()
    assert [(r.seq, r.name, r.issue_price, r.listing_date, r.sector_bonus, r.data_stage, r.gmp) for r in rows] == [
        (0, 'Acme, "A" & é\nSons', 101.25, dt.date(2025, 3, 10), 1, "Early", 0.0),
        (1, "", 0.0, None, 0, "Early", 0.0),
        (2, "Beta", 0.0, None, 0, "Early", 0.0),
        (3, "Beta", 7.0, None, 0, "Early", 0.0),
    ]
    (tmp_path / "nameless.csv").write_text("Status\nListed\n")
    with pytest.raises(ValueError, match="names"):
        refresh.import_master_csv(spark, str(tmp_path / "nameless.csv"), str(tmp_path / "state"))


def test_replaying_polls_again_logs_nothing(spark):
    root = data_dir("sf0.001")
    payloads, log = tables.read_payloads(spark, root), tables.read_history(spark, root)
    runs = replay.requested_runs(payloads, tables.read_table(spark, root, "feed_polls"))
    run = lambda history: replay.replay(payloads, runs, tables.read_bars(spark, root), tables.read_master(spark, root), history)["appended"]
    first = run(log).collect()
    assert first and len({r.id for r in first}) == len(first)
    by_time = sorted(first, key=lambda r: r.id)
    assert [r.date_time for r in by_time] == sorted(r.date_time for r in first)
    assert run(log.unionByName(spark.createDataFrame(first, log.schema))).isEmpty()
