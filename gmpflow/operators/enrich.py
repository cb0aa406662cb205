"""One refresh's enriched batch: premium records linked to the other feeds of the snapshot.

Linking runs on distinct names: each side is looked up exactly, and only misses are
fuzzy-matched. Size and the three multiples come as one block from the
subscription partner when there is one, else from the fundamentals partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.functions.similarity import similarity_at_least
from gmpflow.functions.text import keyword_flag
from gmpflow.operators.cleaning import clean_feed_names
from gmpflow.operators.feeds import (
    keep_last,
    normalize_premium_feed,
    normalize_price_feed,
    normalize_subscription_feed,
    union_fundamentals,
)
from gmpflow.operators.history import momentum_asof
from gmpflow.operators.market import market_context
from gmpflow.operators.matching import link_names
from gmpflow.session import materialize
from gmpflow.sources.payloads import attach_scalar

SUB_CUTOFF = 0.55
FUND_CUTOFF = 0.55
PRICE_CUTOFF = 0.6


def exact_name_coverage(snapshot: DataFrame) -> DataFrame:
    """Per premium record: does the subscription, fundamentals or price feed hold the same name?"""
    names = clean_feed_names(snapshot)
    prem = names.filter(F.col("feed") == "premium").select("pos", "name")
    group = F.when(F.col("feed") == "subscription", F.lit("sub")).when(
        F.col("feed").isin("fund_sme", "fund_mainboard"), F.lit("fund")
    ).when(F.col("feed") == "price", F.lit("price"))
    others = names.filter(F.col("feed") != "premium").select("name", group.alias("g")).distinct()
    flags = others.groupBy("name").agg(
        F.max((F.col("g") == "sub").cast("int")).alias("s"),
        F.max((F.col("g") == "fund").cast("int")).alias("f"),
        F.max((F.col("g") == "price").cast("int")).alias("p"),
    )
    j = prem.join(flags, "name", "left")
    return j.select("pos", "name", *[F.coalesce(F.col(c) == 1, F.lit(False)).alias(a)
                                     for c, a in (("s", "in_subscription"), ("f", "in_fundamentals"), ("p", "in_price"))])


def snapshot_sides(snapshot: DataFrame) -> dict:
    """Typed sides of one snapshot: premium rows, one subscription row per name, fundamentals, prices.

    ``subscription_links`` maps premium names to subscription names; the other feeds are only searched for the rest.

    The snapshot and each side are checkpointed, so the several links and joins that
    read them start from written rows rather than re-parsing the payloads.
    """
    snapshot = materialize(snapshot)
    prem = normalize_premium_feed(snapshot)
    sub = keep_last(
        normalize_subscription_feed(snapshot).select("name", "pos", "price", "qib", "nii", "retail", "size_cr"),
        ["name"], [F.col("pos")],
    )
    fund = union_fundamentals(snapshot)
    price = normalize_price_feed(snapshot).select("name", "price")
    sides = {"premium": prem, "subscription": sub, "fundamentals": fund, "price": price}
    sides = {k: materialize(v) for k, v in sides.items()}
    links = link_names(sides["premium"], sides["subscription"], SUB_CUTOFF).select("name", F.col("matched_name").alias("sub_name"))
    return {**sides, "subscription_links": materialize(links)}


def merge_subscription_fundamentals(snapshot: DataFrame, sides: dict | None = None) -> DataFrame:
    """Size and multiples per premium record: subscription block, else fundamentals, else zeros."""
    sides = sides or snapshot_sides(snapshot)
    prem, sub, fund = sides["premium"], sides["subscription"], sides["fundamentals"]
    sub_link = sides["subscription_links"]
    fund_link = link_names(prem.join(sub_link, "name", "left_anti"), fund, FUND_CUTOFF).select("name", F.col("matched_name").alias("fund_name"))
    s = sub.select(F.col("name").alias("sub_name"), F.struct("size_cr", "qib", "nii", "retail").alias("sub_block"))
    f = fund.select(F.col("name").alias("fund_name"), "source_type",
                    F.struct("size_cr", "qib", "nii", "retail").alias("fund_block"))
    j = (
        prem.select("pos", "name")
        .join(sub_link, "name", "left").join(s, "sub_name", "left")
        .join(fund_link, "name", "left").join(f, "fund_name", "left")
    )
    has_sub, has_fund = F.col("sub_name").isNotNull(), F.col("fund_name").isNotNull()
    zeros = F.struct(*[F.lit(0.0).alias(c) for c in ("size_cr", "qib", "nii", "retail")])
    block = F.when(has_sub, F.col("sub_block")).when(has_fund, F.col("fund_block")).otherwise(zeros)
    return j.select(
        "pos", "name",
        F.when(has_sub, F.lit("subscription")).when(has_fund, F.lit("fundamentals")).otherwise(F.lit("none")).alias("source"),
        F.when(has_sub, F.col("sub_name")).when(has_fund, F.col("fund_name")).alias("matched_name"),
        F.when(has_fund & ~has_sub, F.col("source_type")).alias("fund_source_type"),
        block.getField("size_cr").alias("size_cr"), block.getField("qib").alias("qib"),
        block.getField("nii").alias("nii"), block.getField("retail").alias("retail"),
    )


def backfill_issue_price(snapshot: DataFrame, sides: dict | None = None) -> DataFrame:
    """Issue price: premium if non-zero, else the subscription partner's, else the price feed's, else 0."""
    sides = sides or snapshot_sides(snapshot)
    prem, sub, price = sides["premium"], sides["subscription"], sides["price"]
    sub_link = sides["subscription_links"]
    priced = sub_link.join(sub.where("price != 0").select(F.col("name").alias("sub_name")), "sub_name")
    missing = prem.where("coalesce(issue_price, 0) = 0").join(priced, "name", "left_anti")
    price_link = link_names(missing, price, PRICE_CUTOFF).select("name", F.col("matched_name").alias("price_name"))
    j = (
        prem.select("pos", "name", F.col("issue_price").alias("p0"))
        .join(sub_link, "name", "left")
        .join(sub.select(F.col("name").alias("sub_name"), F.col("price").alias("p1")), "sub_name", "left")
        .join(price_link, "name", "left")
        .join(price.select(F.col("name").alias("price_name"), F.col("price").alias("p2")), "price_name", "left")
    )
    def nz(c):
        return F.coalesce(F.col(c), F.lit(0.0)) != 0

    src = F.when(nz("p0"), F.lit("premium")).when(nz("p1"), F.lit("subscription")).when(nz("p2"), F.lit("price")).otherwise(F.lit("none"))
    val = F.when(nz("p0"), F.col("p0")).when(nz("p1"), F.col("p1")).when(nz("p2"), F.col("p2")).otherwise(F.lit(0.0))
    return j.select("pos", "name", val.alias("issue_price"), src.alias("price_source"))


def enrich_premium_batch(snapshot: DataFrame, bars: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Premium records of one snapshot with linked size, multiples, price, market context and momentum."""
    sides = snapshot_sides(snapshot)
    prem = sides["premium"]
    merged = merge_subscription_fundamentals(snapshot, sides).drop("name")
    prices = backfill_issue_price(snapshot, sides).drop("name")
    spark = snapshot.sparkSession
    run = spark.range(1).select(F.to_date(F.lit(str(as_of)).cast("timestamp_ntz")).alias("as_of"))
    ctx = market_context(bars, run).select(F.col("trend").alias("nifty_trend_30d"), F.col("vix").alias("current_vix"))
    mom = momentum_asof(prem.select("pos", "name", "gmp"), history, as_of).select("pos", F.col("momentum").alias("gmp_momentum"))
    j = prem.select("pos", "name", "gmp", "listing_price", "listing_date", "status").join(prices, "pos").join(merged, "pos").join(mom, "pos")
    j = attach_scalar(j, ctx)
    return j.select(
        "pos", "name", "issue_price", "price_source", "gmp", "listing_price", "listing_date", "status",
        "source", "matched_name", "fund_source_type",
        F.col("size_cr").alias("ipo_size_cr"), F.col("qib").alias("sub_qib"), F.col("nii").alias("sub_nii"),
        F.col("retail").alias("sub_retail"), "nifty_trend_30d", "current_vix", "gmp_momentum",
        keyword_flag("name").alias("sector_bonus"),
        F.when(F.col("qib") > 0, F.lit("Mature")).otherwise(F.lit("Early")).alias("data_stage"),
    )


def enrichment_summary(batch: DataFrame) -> DataFrame:
    """Counts over one enriched batch: rows, matches by source and segment, price fills, keyword hits."""
    fund = F.col("source") == "fundamentals"
    out = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("source") == "subscription").alias("subscription_matches"),
        F.count_if(fund & (F.col("fund_source_type") == "SME")).alias("sme_matches"),
        F.count_if(fund & (F.col("fund_source_type") == "Mainboard")).alias("mainboard_matches"),
        F.count_if(F.col("price_source") == "subscription").alias("filled_from_subscription"),
        F.count_if(F.col("price_source") == "price").alias("filled_from_price"),
        F.count_if(F.col("sector_bonus") == 1).alias("keyword_hits"),
    )
    return out.select("rows", "subscription_matches", "sme_matches", "mainboard_matches",
                      "filled_from_subscription", "filled_from_price",
                      (F.col("filled_from_subscription") + F.col("filled_from_price")).alias("filled_total"),
                      "keyword_hits")


def borrowed_figures(snapshot: DataFrame) -> DataFrame:
    """Premium records that got their size and multiples through a name other than their own.

    ``borrowed`` tells that the snapshot has another issue of exactly that name, so the figures belong to it; else the
    names are probably two spellings. ``sharers`` counts all premium records with the same figures.
    """
    sides = snapshot_sides(snapshot)
    merged = materialize(merge_subscription_fundamentals(snapshot, sides))
    loose = merged.where("matched_name != name")
    scores = loose.select("name", "matched_name").distinct().withColumn("score", similarity_at_least(F.col("matched_name"), F.col("name"), min(SUB_CUTOFF, FUND_CUTOFF)))
    owners = sides["premium"].select(F.col("name").alias("matched_name"), F.lit(True).alias("owned")).distinct()
    sharers = merged.groupBy("source", "matched_name").agg(F.count(F.lit(1)).alias("sharers"))
    found = loose.join(scores, ["name", "matched_name"]).join(owners, "matched_name", "left").join(sharers, ["source", "matched_name"])
    return found.join(sides["premium"].select("pos", "status"), "pos").select(
        "pos", "name", "status", "source", "matched_name", "score", F.coalesce("owned", F.lit(False)).alias("borrowed"), "sharers", "size_cr", "qib", "nii", "retail"
    )


def misled_forecasts(figures: DataFrame) -> DataFrame:
    """How many Upcoming issues the model forecasts only because of another issue's institutional bids."""
    return figures.agg(F.count_if((F.col("status") == "Upcoming") & F.col("borrowed") & (F.col("qib") > 0)).alias("misled"))
