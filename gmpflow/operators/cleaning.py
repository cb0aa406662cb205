"""Column-cleaning jobs over the records of landed feeds.

Each job reads the cells it needs from ``feed_records`` output and applies the
expressions of :mod:`gmpflow.functions.text`; there is no per-row Python here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gmpflow.functions import text
from gmpflow.schemas import FUND_FEEDS, FUND_SIZE_KEY


def cell(key: str) -> Column:
    """The text of one record cell; null when the key is absent or the value is JSON null."""
    return F.try_element_at(F.col("cells"), F.lit(key))


def raw_name() -> Column:
    """The cell holding the company name, per feed."""
    return (
        F.when(F.col("feed").isin("premium", "subscription"), cell("Name"))
        .when(F.col("feed").isin(*FUND_FEEDS), F.coalesce(cell("Company Name"), cell("Company")))
        .when(F.col("feed") == "price", cell("~IPO"))
    )


def strip_html_cells(records: DataFrame) -> DataFrame:
    """One row per record and key: the raw cell and its plain text."""
    kv = records.select("payload_id", "pos", F.explode("cells").alias("cell_key", "raw"))
    return kv.select("payload_id", "pos", "cell_key", "raw", text.strip_html("raw").alias("text"))


def clean_feed_names(records: DataFrame) -> DataFrame:
    """The company join key of every record of every feed."""
    return records.select(
        "payload_id", "pos", "feed", raw_name().alias("raw")
    ).withColumn("name", text.clean_name("raw"))


def parse_gmp_amounts(records: DataFrame) -> DataFrame:
    prem = records.filter(F.col("feed") == "premium")
    return prem.select("payload_id", "pos", cell("GMP").alias("raw")).withColumn("gmp", text.parse_amount("raw"))


def parse_price_bands(records: DataFrame) -> DataFrame:
    rows = records.filter(F.col("feed").isin("premium", "price"))
    raw = F.when(F.col("feed") == "premium", cell("Price")).otherwise(cell("Issue Price (Rs.)"))
    price = F.when(F.col("feed") == "premium", text.parse_price_band("raw", "dash")).otherwise(
        text.parse_price_band("raw", "to")
    )
    return rows.select("payload_id", "pos", "feed", raw.alias("raw")).withColumn("price", price)


def parse_issue_sizes(records: DataFrame) -> DataFrame:
    rows = records.filter(F.col("feed").isin("subscription", *FUND_FEEDS))
    raw = F.when(F.col("feed") == "subscription", cell("IPO Size")).otherwise(cell(FUND_SIZE_KEY))
    return rows.select("payload_id", "pos", "feed", raw.alias("raw")).withColumn(
        "size_cr", text.parse_issue_size("raw")
    )


def multiples(feed: Column) -> list[Column]:
    """QIB, NII and retail multiples of a subscription or fundamentals record."""
    out = []
    for alias, sub_key, fund_key in (("qib", "QIB", "QIB (x)"), ("nii", "NII", "NII (x)"), ("retail", "RII", "Retail (x)")):
        out.append(
            F.when(feed == "subscription", text.parse_sub_multiple(cell(sub_key)))
            .otherwise(text.parse_fund_multiple(cell(fund_key)))
            .alias(alias)
        )
    return out


def parse_multiples(records: DataFrame) -> DataFrame:
    rows = records.filter(F.col("feed").isin("subscription", *FUND_FEEDS))
    return rows.select("payload_id", "pos", "feed", *multiples(F.col("feed")))


def listing_date_raw() -> Column:
    s = cell("~Str_Listing")
    return F.when(s.isNotNull() & (s != ""), s).otherwise(cell("Listing"))


def parse_listing_dates(records: DataFrame, year: int = 2025) -> DataFrame:
    prem = records.filter(F.col("feed") == "premium")
    return prem.select("payload_id", "pos", listing_date_raw().alias("raw")).withColumn(
        "listing_date", text.parse_listing_date("raw", year)
    )


def extract_listing_status(records: DataFrame) -> DataFrame:
    prem = records.filter(F.col("feed") == "premium")
    price = text.listing_marker_price(cell("Name"))
    return prem.select("payload_id", "pos", price.alias("listing_price")).withColumn(
        "status", text.listing_status(F.col("listing_price"))
    )
