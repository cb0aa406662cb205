"""Market context from daily index bars: windows, trailing return, volatility level, gaps.

Every as-of question is answered for a whole table of run dates at once: each bar is
fanned out to the run dates whose look-back window holds it (a bounded band join,
``window + 1`` copies per bar), and grouping by run date finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gmpflow.sources.payloads import attach_scalar

INDEX_SYMBOL = "NX50"
VIX_SYMBOL = "NXVOL"
DEFAULT_DATE = "2026-06-30"
DEFAULT_VIX = 12.0


def market_window(bars: DataFrame, as_of=DEFAULT_DATE, days: int = 40,
                  symbols=(INDEX_SYMBOL, VIX_SYMBOL)) -> DataFrame:
    """Closes of ``symbols`` from ``as_of - days`` through ``as_of`` (NaN kept)."""
    d = F.lit(str(as_of)).cast("date")
    return bars.filter(
        F.col("symbol").isin(*symbols) & (F.col("bar_date") >= F.date_sub(d, int(days))) & (F.col("bar_date") <= d)
    ).select("symbol", "bar_date", "close")


def _fan_out(bars: DataFrame, run_dates: DataFrame, window: int) -> DataFrame:
    """Pair each run date with the bars in [run - window, run] (equi-join on a fanned-out date)."""
    fanned = bars.select(
        "bar_date", "close", F.explode(F.sequence(F.col("bar_date"), F.date_add("bar_date", int(window)))).alias("as_of")
    )
    return run_dates.select("as_of").join(fanned, "as_of")


def trailing_returns(bars: DataFrame, run_dates: DataFrame, symbol: str = INDEX_SYMBOL,
                     window: int = 40, lookback: int = 30) -> DataFrame:
    """Per run date: (last - past) / past over the symbol's non-NaN bars in the window.

    ``past`` is the bar nearest to ``last_date - lookback`` in either direction,
    the later one on ties. 0 when there are no bars or ``past`` is 0.
    """
    sym = bars.filter((F.col("symbol") == symbol) & ~F.isnan("close"))
    pairs = _fan_out(sym, run_dates, window)
    last = pairs.groupBy("as_of").agg(
        F.max_by("close", "bar_date").alias("last"), F.max("bar_date").alias("last_date")
    )
    target = F.date_sub(F.col("last_date"), int(lookback))
    gap = F.abs(F.datediff("bar_date", target))
    past = (
        pairs.join(last, "as_of")
        .groupBy("as_of")
        .agg(F.min_by("close", F.struct(gap, -F.datediff("bar_date", F.lit("1970-01-01").cast("date")))).alias("past"),
             F.first("last").alias("last"))
    )
    trend = F.when(F.col("past").isNull() | (F.col("past") == 0), F.lit(0.0)).otherwise(
        (F.col("last") - F.col("past")) / F.col("past")
    )
    return run_dates.select("as_of").join(past, "as_of", "left").select(
        "as_of", F.coalesce(trend, F.lit(0.0)).alias("trend")
    )


def latest_levels(bars: DataFrame, run_dates: DataFrame, symbol: str = VIX_SYMBOL,
                  window: int = 40, default: float = DEFAULT_VIX) -> DataFrame:
    """Per run date: the latest close of ``symbol`` in the window; ``default`` if none, NaN or 0."""
    sym = bars.filter(F.col("symbol") == symbol)
    last = _fan_out(sym, run_dates, window).groupBy("as_of").agg(F.max_by("close", "bar_date").alias("c"))
    val = F.when(F.col("c").isNull() | F.isnan("c") | (F.col("c") == 0), F.lit(default)).otherwise(F.col("c"))
    return run_dates.select("as_of").join(last, "as_of", "left").select("as_of", val.alias("vix"))


def _one_date(spark: SparkSession, as_of) -> DataFrame:
    return spark.range(1).select(F.lit(str(as_of)).cast("date").alias("as_of"))


def index_trailing_return(bars: DataFrame, as_of=DEFAULT_DATE, symbol: str = INDEX_SYMBOL,
                          window: int = 40, lookback: int = 30) -> DataFrame:
    return trailing_returns(bars, _one_date(bars.sparkSession, as_of), symbol, window, lookback)


def latest_vix_level(bars: DataFrame, as_of=DEFAULT_DATE, symbol: str = VIX_SYMBOL,
                     window: int = 40, default: float = DEFAULT_VIX) -> DataFrame:
    return latest_levels(bars, _one_date(bars.sparkSession, as_of), symbol, window, default)


def market_context(bars: DataFrame, run_dates: DataFrame, window: int = 40, lookback: int = 30) -> DataFrame:
    """Trend and volatility level for every run date."""
    return trailing_returns(bars, run_dates, INDEX_SYMBOL, window, lookback).join(
        latest_levels(bars, run_dates, VIX_SYMBOL, window), "as_of"
    )


def market_context_backfill(bars: DataFrame, start: str = "2024-01-01") -> DataFrame:
    """Trend and volatility level as of every index trading day from ``start`` on."""
    days = bars.filter((F.col("symbol") == INDEX_SYMBOL) & (F.col("bar_date") >= F.lit(start).cast("date")))
    return market_context(bars, days.select(F.col("bar_date").alias("as_of")).distinct())


def market_bar_gaps(bars: DataFrame) -> DataFrame:
    """Per symbol: date span, bar count, weekdays without a bar, NaN and zero closes."""
    per = bars.groupBy("symbol").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.countDistinct(F.when(F.weekday("bar_date") < 5, F.col("bar_date"))).alias("weekday_bars"),
        F.count_if(F.isnan("close")).alias("nan_closes"),
        F.count_if(F.col("close") == 0).alias("zero_closes"),
    )
    weekdays = F.size(F.filter(F.sequence("first_date", "last_date"), lambda d: F.weekday(d) < 5))
    return per.select(
        "symbol", "first_date", "last_date", "bars",
        (weekdays - F.col("weekday_bars")).cast("bigint").alias("missing_weekdays"),
        "nan_closes", "zero_closes",
    )


def asof_close_calendar(bars: DataFrame, symbol: str = VIX_SYMBOL) -> DataFrame:
    """For each bar of ``symbol`` with a non-NaN close, the date range it is the latest close for.

    Columns: ``from_date``, ``to_date`` (null for the last bar, open-ended), ``close``.
    One row per bar, so the table is as small as the bar series.
    """
    sym = bars.filter((F.col("symbol") == symbol) & ~F.isnan("close"))
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return sym.select(
        F.col("bar_date").alias("from_date"),
        F.date_sub(F.lead("bar_date").over(w), 1).alias("to_date"),
        "close",
    )


def history_vix_check(history: DataFrame, bars: DataFrame, symbol: str = VIX_SYMBOL) -> DataFrame:
    """Stamped VIX of every log row against the market close as of the row's date.

    The bar calendar is expanded to one row per calendar day it covers (bounded by the
    bar series' span), then joined on the day; days after the last bar take its close.
    """
    cal = asof_close_calendar(bars, symbol)
    closed = cal.filter(F.col("to_date").isNotNull()).select(
        F.explode(F.sequence("from_date", "to_date")).alias("day"), "close"
    )
    tail = cal.filter(F.col("to_date").isNull()).select(F.col("from_date").alias("tail_from"), F.col("close").alias("tail_close"))
    h = history.select("id", "vix", F.to_date("date_time").alias("day"))
    j = h.join(closed, "day", "left")
    last_bar = tail.agg(F.max("tail_from").alias("tail_from"), F.max_by("tail_close", "tail_from").alias("tail_close"))
    j = attach_scalar(j, last_bar)
    market = F.coalesce(F.col("close"), F.when(F.col("day") >= F.col("tail_from"), F.col("tail_close")))
    diff = F.when(F.col("vix").isNotNull() & ~F.isnan("vix") & market.isNotNull(), F.col("vix") - market)
    return j.select("id", "vix", market.alias("market_vix"), diff.alias("diff"))
