"""Going back over stored issues with everything landed since: repairs, and features as they stood before a listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gmpflow.functions import text
from gmpflow.functions.numeric import zero_if_missing
from gmpflow.operators.cleaning import cell, multiples, raw_name
from gmpflow.operators.market import market_context
from gmpflow.operators.master import conform_master, conform_name, corrupted_rule, reduce_duplicate_names, restage
from gmpflow.operators.model import kept_training_rows
from gmpflow.schemas import FUND_FEEDS, FUND_SIZE_KEY

#: The code point of the rupee sign, which once was stored as the size of an issue.
MISREAD_SIZE = 8377.0
MULTIPLES = ["sub_qib", "sub_nii", "sub_retail"]


def latest_known_values(records: DataFrame) -> DataFrame:
    """Per cleaned name, the latest price, size, multiples and listing date that any record holds.

    Each value comes from its best source that has one: prices from the premium, then the
    subscription, then the price feed; sizes and multiples from the subscription, then the fundamentals
    feeds. One aggregate finds all of them, so a name in many polls is combined before the shuffle.
    """
    feed, latest = F.col("feed"), F.struct("fetched_at", "payload_id", "pos")
    price = (
        F.when(feed == "premium", text.parse_price_band(cell("Price"), "dash"))
        .when(feed == "subscription", text.read_plain_number(cell("IPO Price")))
        .when(feed == "price", text.parse_price_band(cell("Issue Price (Rs.)"), "to"))
    )
    size = F.when(feed == "subscription", text.parse_issue_size(cell("IPO Size"))).when(feed.isin(*FUND_FEEDS), text.parse_issue_size(cell(FUND_SIZE_KEY)))
    listed = F.when(feed == "premium", text.iso_date_text(cell("~Str_Listing")))
    cells = records.select(
        text.clean_name(raw_name()).alias("name"), "feed", latest.alias("at"), price.alias("price"), size.alias("size"), listed.alias("listed"), *multiples(feed)
    )

    def best(value: Column, has_value: Column, *sources: Column) -> Column:
        return F.coalesce(*(F.max_by(value, F.when(source & has_value, F.col("at"))) for source in sources))

    subscription, fundamentals = feed == "subscription", feed.isin(*FUND_FEEDS)
    block = F.struct(F.col("qib").alias("sub_qib"), F.col("nii").alias("sub_nii"), F.col("retail").alias("sub_retail"))
    return cells.groupBy("name").agg(
        best(F.col("price"), F.col("price") > 0, feed == "premium", subscription, feed == "price").alias("known_price"),
        best(F.col("size"), F.col("size") > 0, subscription, fundamentals).alias("known_size"),
        best(block, F.greatest("qib", "nii", "retail") > 0, subscription, fundamentals).alias("known_multiples"),
        best(F.col("listed"), F.col("listed").isNotNull(), feed == "premium").alias("known_date"),
    )


def repair_master(master: DataFrame, records: DataFrame) -> DataFrame:
    """The master, one row for each name, with what it lacks filled from every record ever landed.

    Lacking are prices and sizes of 0, sizes that hold a misread rupee sign, multiples that are all 0
    and unreadable listing dates; other values stay. ``filled`` lists the columns that got a value. Stages follow
    the repaired multiples. Repairing a repaired master changes nothing.
    """
    stored = reduce_duplicate_names(conform_master(master)).drop("first_seq", "copies")
    stored = stored.withColumns({c: zero_if_missing(c) for c, kind in stored.dtypes if kind == "double"})
    no_multiples = (F.col("sub_qib") == 0) & (F.col("sub_nii") == 0) & (F.col("sub_retail") == 0)
    lacks = {
        "issue_price": (F.col("issue_price") == 0, F.col("known_price")),
        "ipo_size_cr": (F.col("ipo_size_cr").isin(0.0, MISREAD_SIZE), F.col("known_size")),
        "listing_date": (F.col("listing_date").isNull(), F.col("known_date")),
        **{c: (no_multiples, F.col(f"known_multiples.{c}")) for c in MULTIPLES},
    }
    joined = stored.join(latest_known_values(records), "name", "left")
    has_value = lambda column, known: known.isNotNull() if column == "listing_date" else known > 0  # a record's block of multiples may hold zeros
    filled = F.array_compact(F.array(*(F.when(lacking & has_value(c, known), F.lit(c)) for c, (lacking, known) in lacks.items())))
    empty = {"listing_date": F.lit(None).cast("date")}
    values = {c: F.when(lacking, F.coalesce(known, empty.get(c, F.lit(0.0)))).otherwise(F.col(c)) for c, (lacking, known) in lacks.items()}
    repaired = joined.withColumns({"filled": filled, **values})
    corrupted = corrupted_rule(F.col("status"), *map(F.col, MULTIPLES))
    stage = F.when(F.coalesce(corrupted, F.lit(False)), F.lit("Corrupted")).otherwise(restage(F.col("data_stage"), F.col("sub_qib")))
    return repaired.withColumn("data_stage", stage).select(*stored.columns, "filled")


def fill_counts(repaired: DataFrame) -> DataFrame:
    """How many values a repair filled in each column; columns without any are left out."""
    return repaired.select(F.explode("filled").alias("column")).groupBy("column").agg(F.count("*").alias("filled"))


def listing_eve_training_set(master: DataFrame, history: DataFrame, bars: DataFrame, days: int = 3) -> DataFrame:
    """Training rows with premium, momentum and market features as known on the day before the listing.

    The stored master overwrites its premium after a listing, so a model trained on it sees values that no
    forecast would have had. Issues are the trainable ones with a listing date. Nothing logged or
    traded on the listing day or later plays a part.
    """
    issues = kept_training_rows(reduce_duplicate_names(conform_master(master))).where("listing_date is not null")
    issues = issues.withColumn("as_of", F.date_sub("listing_date", 1)).drop("gmp", "gmp_momentum", "nifty_trend_30d", "current_vix")

    log = history.select(conform_name("ipo_name").alias("name"), "date_time", "id", "gmp").join(issues.select("name", "listing_date"), "name")
    order, listing = F.struct("date_time", "id"), F.col("listing_date").cast("timestamp_ntz")
    eve = listing - F.expr("INTERVAL 1 SECOND")
    past_time = eve - F.expr(f"INTERVAL {int(days)} DAYS")
    on = lambda condition: F.when(condition, order)
    row = F.struct("gmp")  # so that a logged null isn't mistaken for no row
    seen = log.where(F.col("date_time") < listing).groupBy("name").agg(
        F.max_by("gmp", on(F.col("gmp").isNotNull() & ~F.isnan("gmp"))).alias("gmp"),
        F.coalesce(F.max_by(row, on(F.col("date_time") <= past_time)), F.min_by(row, on(F.col("date_time") <= eve))).alias("past"),
    )
    context = market_context(bars, issues.select("as_of").distinct())
    gmp = F.coalesce("gmp", F.lit(0.0))
    momentum = F.when(F.col("past.gmp").isNotNull() & ~F.isnan("past.gmp"), gmp - F.col("past.gmp")).otherwise(F.lit(0.0))
    return issues.join(seen, "name", "left").join(context, "as_of").select(
        "name", "as_of", gmp.alias("gmp"), "ipo_size_cr", *MULTIPLES, F.col("trend").alias("nifty_trend_30d"), F.col("vix").alias("current_vix"),
        momentum.alias("gmp_momentum"), "sector_bonus", "gain",
    )


def repair_history(history: DataFrame, bars: DataFrame) -> DataFrame:
    """The change log with clean names, without repeated rows, and with the market values that it lacks.

    Names lose exchange suffixes and leaked badges. Of rows that then agree in name, time, premium and
    multiple, the one with the least id stays. A trend that is null or NaN and a volatility level that is null, NaN or 0
    are taken from the bars as of the row's date. ``copies`` and ``renamed`` count the rows that each
    row stands for and those of them with another name before; ``new_trend`` and ``new_vix`` tell which values were filled.
    """
    names = history.withColumns({"ipo_name": conform_name("ipo_name"), "changed": ~conform_name("ipo_name").eqNullSafe(F.col("ipo_name"))})
    kept = F.min_by(F.struct("id", "nifty_trend", "vix"), F.struct(F.col("id").isNull(), "id"))
    rows = names.groupBy("ipo_name", "date_time", "gmp", "sub").agg(kept.alias("row"), F.count(F.lit(1)).alias("copies"), F.count_if("changed").alias("renamed"))
    rows = rows.select("row.*", "ipo_name", "date_time", "gmp", "sub", "copies", "renamed", F.to_date("date_time").alias("as_of"))
    missing = lambda column: F.col(column).isNull() | F.isnan(column)
    rows = rows.withColumns({"new_trend": missing("nifty_trend"), "new_vix": missing("vix") | (F.col("vix") == 0)})
    days = history.select(F.to_date("date_time").alias("as_of")).where("as_of is not null").distinct()
    market = market_context(bars, days).select("as_of", "trend", F.col("vix").alias("level"))
    return rows.join(market, "as_of", "left").select(
        "id", "date_time", "ipo_name", "gmp", "sub", F.when(F.col("new_trend"), F.col("trend")).otherwise(F.col("nifty_trend")).alias("nifty_trend"),
        F.when(F.col("new_vix"), F.col("level")).otherwise(F.col("vix")).alias("vix"), "copies", "renamed", "new_trend", "new_vix",
    )


def history_repairs(repaired: DataFrame) -> DataFrame:
    """How many names, repeats, trends and volatility levels a repair of the change log changed."""
    return repaired.agg(
        F.coalesce(F.sum("renamed"), F.lit(0)).alias("names"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
        F.count_if("new_trend").alias("trends"), F.count_if("new_vix").alias("levels"),
    )
