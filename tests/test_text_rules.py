"""Edge tables for the cell-cleaning rules, each evaluated by Spark on one small column."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gmpflow.functions import text


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


NAMES = [
    (None, "Unknown"),
    ("", "Unknown"),
    ("<b>Acme &amp; Sons Ltd.</b>", "Acme and Sons"),
    ("Acme Limited IPO", "Acme"),
    ("Beta Tech NSE SME IPO", "Beta Tech"),
    ("Beta Tech bse sme", "Beta Tech"),
    ("Gamma Ltd IPOL@178 (12%)", "Gamma Ltd"),
    ("AcmeIPOU", "Acme"),
    ("OmegaIPOCAllotted", "Omega"),
    ("Delta  Power", "Delta Power"),
    (" Zeta Solar ", "Zeta Solar"),
    ("Kappa ipo", "Kappa"),
]


def test_clean_name(spark):
    assert _apply(spark, [v for v, _ in NAMES], text.clean_name) == [e for _, e in NAMES]


AMOUNTS = [("₹25", 25.0), ("-", 0.0), ("", 0.0), (None, 0.0), ("₹1,250", 1250.0), ("-15", -15.0),
           ("₹--(0.00%)", 0.0), ("Rs. 5", 5.0), ("<b>&#8377;30</b>", 30.0), ("TBA", 0.0), ("12.5 (8%)", 12.5)]


def test_parse_amount(spark):
    assert _apply(spark, [v for v, _ in AMOUNTS], text.parse_amount) == [e for _, e in AMOUNTS]


@pytest.mark.parametrize("style,cases", [
    ("dash", [("₹100-120", 120.0), ("₹95", 95.0), ("-", 0.0), ("TBA", 0.0), ("1,000-1,100", 1100.0),
              (None, 0.0), ("<span>50-55</span>", 55.0)]),
    ("to", [("₹ 100 to ₹ 120", 120.0), ("100 TO 120", 120.0), ("150", 150.0), ("", 0.0)]),
])
def test_parse_price_band(spark, style, cases):
    assert _apply(spark, [v for v, _ in cases], lambda c: text.parse_price_band(c, style)) == [e for _, e in cases]


def test_parse_issue_size_decodes_the_rupee_entity_first(spark):
    cases = [("1,234.56 Cr", 1234.56), ("&#8377;500 Cr", 500.0), ("-", 0.0), (None, 0.0), ("<b>77.5</b>", 77.5)]
    assert _apply(spark, [v for v, _ in cases], text.parse_issue_size) == [e for _, e in cases]


def test_parse_multiples(spark):
    fund = [("1,234.5x", 1234.5), ("~", 0.0), ("12.3x", 12.3), ("-", 0.0), ("<b>3.2x</b>", 3.2), (None, 0.0)]
    sub = [("1,234.5", 0.0), ("12.5", 12.5), ("12d", 0.0), ("nan", 0.0), (" 7 ", 7.0), (None, 0.0)]
    assert _apply(spark, [v for v, _ in fund], text.parse_fund_multiple) == [e for _, e in fund]
    assert _apply(spark, [v for v, _ in sub], text.parse_sub_multiple) == [e for _, e in sub]


def test_parse_listing_date(spark):
    cases = [("2025-03-14", dt.date(2025, 3, 14)), ("14-Mar", dt.date(2025, 3, 14)), ("TBA", None), ("", None),
             ("2025-3-4", dt.date(2025, 3, 4)), ("31-Feb", None), (None, None)]
    assert _apply(spark, [v for v, _ in cases], text.parse_listing_date) == [e for _, e in cases]
    assert _apply(spark, ["5-Jan"], lambda c: text.parse_listing_date(c, 2026)) == [dt.date(2026, 1, 5)]


def test_listing_marker_and_status(spark):
    cases = [("AcmeIPOL@178.5 (12%)", 178.5), ("Acme IPO", None), ("BetaL@", None), (None, None)]
    prices = _apply(spark, [v for v, _ in cases], text.listing_marker_price)
    assert prices == [e for _, e in cases]
    status = _apply(spark, [v for v, _ in cases], lambda c: text.listing_status(text.listing_marker_price(c)))
    assert status == ["Listed", "Upcoming", "Upcoming", "Upcoming"]


def test_fiscal_year_pads_the_end_year(spark):
    days = ["2025-03-31", "2025-04-01", "2000-01-01", "1999-12-31"]
    assert _apply(spark, days, text.fiscal_year) == ["2024-25", "2025-26", "1999-00", "1999-00"]


def test_keyword_flag_is_a_case_free_substring(spark):
    names = ["Agrotech", "SOLARIS", "Acme", None, "Greenfield Defence"]
    assert _apply(spark, names, text.keyword_flag) == [1, 1, 0, 0, 1]


def test_strip_html_joins_text_runs(spark):
    cells = ["<b>A &amp; B</b> <i>x</i>", "a < b", None, "<!-- c -->Only", "&nbsp;&#8377;5"]
    assert _apply(spark, cells, text.strip_html) == ["A & Bx", "a < b", None, "Only", "₹5"]
