"""Declared schemas of the stored tables. Jobs read with these, never by inference."""

from pyspark.sql import types as T

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("report_id", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

IPO_MASTER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("issue_price", T.DoubleType()),
        T.StructField("gmp", T.DoubleType()),
        T.StructField("listing_price", T.DoubleType()),
        T.StructField("listing_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ipo_size_cr", T.DoubleType()),
        T.StructField("sub_qib", T.DoubleType()),
        T.StructField("sub_nii", T.DoubleType()),
        T.StructField("sub_retail", T.DoubleType()),
        T.StructField("data_stage", T.StringType()),
        T.StructField("nifty_trend_30d", T.DoubleType()),
        T.StructField("avg_vix", T.DoubleType()),
        T.StructField("current_vix", T.DoubleType()),
        T.StructField("gmp_momentum", T.DoubleType()),
        T.StructField("sector_bonus", T.IntegerType()),
    ]
)

# The master as the refresh writes it: listing_date is a real date.
MASTER_VERSION = T.StructType(
    [f if f.name != "listing_date" else T.StructField("listing_date", T.DateType()) for f in IPO_MASTER.fields]
)

GMP_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("ipo_name", T.StringType()),
        T.StructField("gmp", T.DoubleType()),
        T.StructField("sub", T.DoubleType()),
        T.StructField("nifty_trend", T.DoubleType()),
        T.StructField("vix", T.DoubleType()),
    ]
)

MARKET_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
    ]
)

FEED_CATALOG = T.StructType(
    [
        T.StructField("report_id", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

FEED_POLLS = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("poll_id", T.LongType())])

PREDICTIONS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("issue_price", T.DoubleType()),
        T.StructField("predicted_gain_percent", T.DoubleType()),
        T.StructField("predicted_final_price", T.DoubleType()),
        T.StructField("current_gmp", T.DoubleType()),
        T.StructField("sub_qib", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("prediction_date", T.TimestampNTZType()),
    ]
)

TABLES = {
    "feed_payloads": FEED_PAYLOADS,
    "ipo_master": IPO_MASTER,
    "gmp_history": GMP_HISTORY,
    "market_bars": MARKET_BARS,
    "feed_catalog": FEED_CATALOG,
    "feed_polls": FEED_POLLS,
}

# The record cell that holds the issue size in fundamentals feeds, and the names of those feeds.
FUND_SIZE_KEY = "Total Issue Amount (Incl.Firm reservations) (Rs.cr.)"
FUND_FEEDS = ("fund_sme", "fund_mainboard")
