"""Feed normalisation: typed, name-keyed rows from the records of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.functions import text
from gmpflow.operators.cleaning import cell, listing_date_raw, multiples, raw_name
from gmpflow.schemas import FUND_SIZE_KEY


def normalize_premium_feed(records: DataFrame, year: int = 2025) -> DataFrame:
    """Every premium record as name, issue price, GMP, listing price, listing date and status.

    No record is dropped: nameless ones stay as ``Unknown``. Extra columns of the
    records (such as ``fetched_at``) are kept after the typed ones.
    """
    prem = records.filter(F.col("feed") == "premium")
    listing = text.listing_marker_price(cell("Name"))
    extra = [c for c in prem.columns if c not in ("payload_id", "pos", "cells", "feed", "report_id")]
    typed = prem.select(
        "payload_id",
        "pos",
        text.clean_name(cell("Name")).alias("name"),
        text.parse_price_band(cell("Price"), "dash").alias("issue_price"),
        text.parse_amount(cell("GMP")).alias("gmp"),
        listing.alias("listing_price"),
        text.parse_listing_date(listing_date_raw(), year).alias("listing_date"),
        *extra,
    )
    status = text.listing_status(F.col("listing_price")).alias("status")
    return typed.select("payload_id", "pos", "name", "issue_price", "gmp", "listing_price", "listing_date", status, *extra)


def normalize_subscription_feed(records: DataFrame) -> DataFrame:
    """Subscription records as typed rows keyed by cleaned name; nameless rows are dropped."""
    sub = records.filter(F.col("feed") == "subscription")
    extra = [c for c in sub.columns if c not in ("payload_id", "pos", "cells", "feed", "report_id")]
    typed = sub.select(
        "payload_id",
        "pos",
        text.clean_name(cell("Name")).alias("name"),
        text.read_plain_number(cell("IPO Price")).alias("price"),
        *multiples(F.col("feed")),
        text.parse_issue_size(cell("IPO Size")).alias("size_cr"),
        F.when(F.map_contains_key("cells", F.lit("~IPO_Category")), cell("~IPO_Category"))
        .otherwise(F.lit("Unknown"))
        .alias("category"),
        *extra,
    )
    typed = typed.filter(~F.col("name").isin("", "Unknown"))
    stage = F.when(F.col("qib") > 0, F.lit("Mature")).otherwise(F.lit("Early"))
    return typed.select("payload_id", "pos", "name", "price", "qib", "nii", "retail", "size_cr",
                        stage.alias("stage"), "category", *extra)


def normalize_fundamentals_feed(records: DataFrame) -> DataFrame:
    """SME and Mainboard fundamentals as typed rows tagged with their segment."""
    fund = records.filter(F.col("feed").isin("fund_sme", "fund_mainboard"))
    source_type = F.when(F.col("feed") == "fund_sme", F.lit("SME")).otherwise(F.lit("Mainboard"))
    return fund.select(
        "payload_id",
        "pos",
        "feed",
        source_type.alias("source_type"),
        text.clean_name(raw_name()).alias("name"),
        text.parse_issue_size(cell(FUND_SIZE_KEY)).alias("size_cr"),
        *multiples(F.col("feed")),
    )


def keep_last(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the greatest by ``order`` (a max_by aggregate, not an arbitrary pick).

    Partial aggregation keeps one candidate per key per task before the shuffle, so a
    hot key costs no more than a cold one.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(F.max_by(packed, F.struct(*order)).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])


def union_fundamentals(snapshot_records: DataFrame) -> DataFrame:
    """Stack SME then Mainboard fundamentals of one snapshot; one row per name, Mainboard winning.

    The stacked order is (segment rank, position): the last row wins.
    """
    fund = normalize_fundamentals_feed(snapshot_records).withColumn(
        "segment_rank", F.when(F.col("source_type") == "SME", F.lit(0)).otherwise(F.lit(1))
    )
    last = keep_last(
        fund.select("name", "source_type", "size_cr", "qib", "nii", "retail", "segment_rank", "pos"),
        ["name"],
        [F.col("segment_rank"), F.col("pos")],
    )
    stage = F.when(F.col("qib") > 0, F.lit("Mature")).otherwise(F.lit("Early"))
    return last.select("name", "source_type", "size_cr", "qib", "nii", "retail", stage.alias("stage"))


def normalize_price_feed(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per price payload, each cleaned name's upper-band price; the last row of a name wins.

    Records with an empty name cell or a price not above 0 are skipped first. ``keep`` names
    columns of the payload to keep.
    """
    price = records.filter(F.col("feed") == "price")
    raw = cell("~IPO")
    rows = price.filter(raw.isNotNull() & (raw != "")).select(
        "payload_id",
        "pos",
        text.clean_name(raw).alias("name"),
        text.parse_price_band(cell("Issue Price (Rs.)"), "to").alias("price"),
        *keep,
    )
    rows = rows.filter(F.col("price") > 0)
    return keep_last(rows, ["payload_id", "name"], [F.col("pos")]).select("payload_id", "name", "price", *keep)
