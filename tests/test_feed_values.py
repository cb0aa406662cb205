"""Feed normalisation, lookups, summaries and audits on small tables with written-out results.

All companies, prices and payloads are made up for the tests.
"""

import datetime as dt
import html
import json
from html.entities import html5

import pytest

from gmpflow import schemas
from gmpflow.functions import text
from gmpflow.operators import enrich, feeds, master, model
from gmpflow.sources import payloads

SIZE = schemas.FUND_SIZE_KEY
RECORDS = [
    ("premium", 1, 0, {"Name": "<b>Acme &amp; Sons Ltd.</b> IPO", "Price": "95-100", "GMP": "₹12 (12%)", "~Str_Listing": "2025-12-03", "Listing": "1-Jan"}),
    ("premium", 1, 1, {"Name": "Beta SolarIPOL@178.5 (2%)", "Price": "150", "GMP": "-1,005.5", "~Str_Listing": "", "Listing": "12-Dec"}),
    ("premium", 1, 2, {"Name": None, "Price": "-", "GMP": None}),
    ("premium", 1, 3, {"Name": "Gamma BSE SME", "Price": "", "GMP": "--", "Listing": "soon"}),
    ("subscription", 2, 0, {"Name": "Acme and Sons", "IPO Price": "100", "QIB": "2.5", "NII": "1,5", "RII": " 7 ", "IPO Size": "Rs 1,200.5 Cr", "~IPO_Category": "IPO"}),
    ("subscription", 2, 1, {"Name": "Delta", "IPO Price": "NaN", "QIB": "-", "NII": None, "RII": "3x", "IPO Size": None}),
    ("subscription", 2, 2, {"Name": "", "QIB": "9"}),
    ("fund_sme", 3, 0, {"Company Name": "Gamma Limited", SIZE: "10", "QIB (x)": "1,234.5x", "NII (x)": "~", "Retail (x)": "2x"}),
    ("fund_sme", 3, 1, {"Company": "Epsilon", SIZE: "20", "QIB (x)": "0", "NII (x)": "1", "Retail (x)": "1"}),
    ("fund_sme", 3, 2, {"Company": "Epsilon", SIZE: "21", "QIB (x)": "4", "NII (x)": "1", "Retail (x)": "1"}),
    ("fund_mainboard", 4, 0, {"Company Name": "Gamma", SIZE: "30", "QIB (x)": "-", "NII (x)": "5", "Retail (x)": "6"}),
    ("price", 5, 0, {"~IPO": "Beta Solar", "Issue Price (Rs.)": "140 to 150"}),
    ("price", 5, 1, {"~IPO": "Beta Solar", "Issue Price (Rs.)": "151.00 TO 152.00"}),
    ("price", 5, 2, {"~IPO": "Beta Solar", "Issue Price (Rs.)": "0"}),
    ("price", 5, 3, {"~IPO": "", "Issue Price (Rs.)": "80"}),
    ("price", 6, 0, {"~IPO": "Beta Solar", "Issue Price (Rs.)": "99"}),
]


@pytest.fixture(scope="module")
def records(spark):
    at = dt.datetime(2025, 12, 1)
    rows = [(number, pos, feed, 1, at, cells) for feed, number, pos, cells in RECORDS]
    return spark.createDataFrame(rows, "payload_id long, pos int, feed string, report_id int, fetched_at timestamp_ntz, cells map<string,string>").repartition(3)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_premium_records(records):
    assert rows_of(feeds.normalize_premium_feed(records), "pos", "name", "issue_price", "gmp", "listing_price", "listing_date", "status") == [
        (0, "Acme and Sons", 100.0, 12.0, None, dt.date(2025, 12, 3), "Upcoming"),
        (1, "Beta Solar", 150.0, -1005.5, 178.5, dt.date(2025, 12, 12), "Listed"),
        (2, "Unknown", 0.0, 0.0, None, None, "Upcoming"),
        (3, "Gamma", 0.0, 0.0, None, None, "Upcoming"),
    ]


def test_subscription_records(records):
    found = feeds.normalize_subscription_feed(records)
    assert rows_of(found, "name", "price", "qib", "nii", "retail", "size_cr", "stage", "category") == [
        ("Acme and Sons", 100.0, 2.5, 0.0, 7.0, 1200.5, "Mature", "IPO"),
        ("Delta", 0.0, 0.0, 0.0, 0.0, 0.0, "Early", "Unknown"),
    ]


def test_fundamentals_records_and_their_union(records):
    assert rows_of(feeds.normalize_fundamentals_feed(records), "source_type", "pos", "name", "size_cr", "qib", "nii", "retail") == [
        ("Mainboard", 0, "Gamma", 30.0, 0.0, 5.0, 6.0),
        ("SME", 0, "Gamma", 10.0, 1234.5, 0.0, 2.0),
        ("SME", 1, "Epsilon", 20.0, 0.0, 1.0, 1.0),
        ("SME", 2, "Epsilon", 21.0, 4.0, 1.0, 1.0),
    ]
    # the later row of a name wins, and any Mainboard row comes after all SME rows
    assert rows_of(feeds.union_fundamentals(records), "name", "source_type", "size_cr", "qib", "nii", "retail", "stage") == [
        ("Epsilon", "SME", 21.0, 4.0, 1.0, 1.0, "Mature"),
        ("Gamma", "Mainboard", 30.0, 0.0, 5.0, 6.0, "Early"),
    ]


def test_price_records(records):
    assert rows_of(feeds.normalize_price_feed(records), "payload_id", "name", "price") == [(5, "Beta Solar", 152.0), (6, "Beta Solar", 99.0)]


def test_the_last_row_of_each_key_stays(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, None), ("a", 2, "y"), (None, 1, "z"), (None, 0, "w"), ("b", None, "v")], "k string, at int, v string")
    assert rows_of(feeds.keep_last(rows, ["k"], [rows["at"]]), "k", "at", "v") == [("a", 3, None), ("b", None, "v"), (None, 1, "z")]


def test_exact_name_lookup(records):
    assert rows_of(enrich.exact_name_coverage(records), "pos", "name", "in_subscription", "in_fundamentals", "in_price") == [
        (0, "Acme and Sons", True, False, False),
        (1, "Beta Solar", False, False, True),
        (2, "Unknown", True, False, True),  # nameless records of the other feeds have the same key
        (3, "Gamma", False, True, False),
    ]


def test_enrichment_summary(spark):
    rows = [("subscription", None, "premium", 1), ("subscription", None, "subscription", 0), ("fundamentals", "SME", "price", 1), ("fundamentals", "Mainboard", "none", 0), ("none", None, "price", 0)]
    batch = spark.createDataFrame(rows, "source string, fund_source_type string, price_source string, sector_bonus int")
    assert enrich.enrichment_summary(batch).first().asDict() == {
        "rows": 5, "subscription_matches": 2, "sme_matches": 1, "mainboard_matches": 1, "filled_from_subscription": 1, "filled_from_price": 2, "filled_total": 3, "keyword_hits": 2,
    }
    assert set(enrich.enrichment_summary(batch.limit(0)).first()) == {0}


def test_change_summary_counts_each_name_once(spark):
    day = lambda d: dt.datetime(2025, 12, d)
    log = [(1, day(1), "same", 5.0, 1.0, 0.0, 0.0), (2, day(2), "moved", 5.0, 1.0, 0.0, 0.0), (3, day(9), "same", 7.0, 1.0, 0.0, 0.0), (4, day(1), "moved", 6.0, 1.0, 0.0, 0.0)]
    history = spark.createDataFrame(log, schemas.GMP_HISTORY)
    rows = [("same", 5.0, 1.0), ("moved", 6.0, 1.0), ("new", 1.0, 0.0), ("new bids", 0.0, 2.0), ("silent", 0.0, 0.0)]
    schema = "pos int, name string, gmp double, sub_qib double, issue_price double, listing_price double, status string, listing_date date"
    batch = spark.createDataFrame([(i, *row, 100.0, None, "Upcoming", None) for i, row in enumerate(rows)], schema)
    assert master.change_summary(batch, history, day(5)).first().asDict() == {"logged": 3, "unchanged": 1, "skipped": 1}


def listed(spark, rows):
    columns = "seq long, name string, status string, issue_price double, listing_price double, gmp double, ipo_size_cr double, sub_qib double, sub_nii double, " \
              "sub_retail double, nifty_trend_30d double, current_vix double, gmp_momentum double, sector_bonus int"
    return spark.createDataFrame(rows, columns)


def test_recent_errors_of_a_model_that_always_predicts_ten_percent(spark):
    row = lambda i, issue, price, status="Listed": (i, f"issue {i}", status, issue, price, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 14.0, 0.0, 0)
    ten_percent = model.fit_forest(model.kept_training_rows(listed(spark, [row(i, 100.0, 110.0) for i in range(12)])))
    table = listed(spark, [row(1, 100.0, 50.0), row(2, 100.0, 110.0), row(3, 200.0, 275.0), row(4, 0.0, 9.0), row(5, 100.0, None, "Upcoming")])
    found = model.recent_error_report(table, ten_percent, k=2).orderBy("seq").collect()
    assert [(r.seq, round(r.predicted_price, 6), round(r.abs_error, 6)) for r in found] == [(2, 110.0, 0.0), (3, 220.0, 55.0)]
    assert {round(r.mape, 6) for r in found} == {10.0}


def test_the_only_telling_feature_ranks_first(spark):
    row = lambda i: (i, f"issue {i}", "Listed", 100.0, 150.0 if i % 2 else 90.0, 50.0 * (i % 2), 1.0, 1.0, 1.0, 1.0, 0.0, 14.0, 0.0, 0)
    found = model.rank_feature_importance(listed(spark, [row(i) for i in range(60)])).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(1, 9)) and (found[0].feature, round(found[0].importance, 6), found[0].used) == ("gmp", 1.0, True)
    assert [r.feature for r in found[1:]] == sorted(set(model.AUDIT_FEATURES) - {"gmp"}) and not any(r.used for r in found[1:])


def test_poll_status_of_each_expected_feed(spark):
    day = lambda d: dt.datetime(2025, 12, d)
    body = lambda *table: json.dumps({"reportTableData": list(table)})
    rows = [
        (1, 1, "premium", day(1), day(1), 500, None), (2, 1, "premium", day(2), day(2), 200, body({"Name": "Acme"}, {"Name": "Beta"})), (3, 1, "premium", day(8), day(8), 500, None),
        (4, 2, "price", day(1), day(1), 200, body({"~IPO": "Acme"})), (5, 2, "price", day(2), day(2), 200, body()), (6, 3, "fund_sme", day(2), day(2), 200, "<html>"),
    ]
    landed = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    expected = spark.createDataFrame([(1, "premium", None, None), (2, "price", None, None), (3, "fund_sme", None, None), (4, "subscription", None, None)], schemas.FEED_CATALOG)
    assert rows_of(payloads.feed_poll_status(expected, landed, day(5)), "report_id", "payload_id", "state", "record_count", "all_ok") == [
        (1, 2, "ok", 2, False), (2, 5, "empty", 0, False), (3, 6, "failed", 0, False), (4, None, "missing", 0, False),
    ]
    assert rows_of(payloads.feed_poll_status(expected.limit(1), landed, day(5)), "all_ok") == [(True,)]


def test_cells_are_decoded_without_leaving_the_jvm(spark, capsys):
    numbers = [*range(0x180), 0x20B9, 0xD7FF, 0xD800, 0xDFFF, 0xE000, 0xFDD0, 0xFEFF, 0xFFFE, 0xFFFF, 0x1F525, 0x10FFFF, 0x110000, 10**30]
    cells = [f"a&{name}b &{name}" for name in html5] + [f"a&#{n}b&#{n};&#x{n:x};&#X000{n:X} " for n in numbers]
    cells += ["&", "&&amp;lt;", "A & B", "&;", "&#;", "&#x;", "&#xg;", "&unknown;", "&notit;", "&ampere", "", "no reference"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", text.decode_entities("cell").alias("found"))
    assert [(r.cell, r.found) for r in df.collect() if r.found != html.unescape(r.cell)] == []
    df.select(text.clean_name("cell").alias("name"), text.parse_amount("cell").alias("amount")).explain()
    assert "Python" not in capsys.readouterr().out


def test_white_space_around_markup_goes_and_stays_within_text(spark):
    cells = {"<b>A &amp; B</b> <i>x</i>": "A & Bx", "\u3000 <b> a\xa0 b&nbsp;</b>\t<!-- c --> \x1f d<e ": "a\xa0 bd<e", " &lt;b> ": "<b>", "<br> <br>": "", "": ""}
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", text.strip_html("cell").alias("found"))
    assert {r.cell: r.found for r in df.collect()} == cells
