"""Jobs over the grey-market-premium change log (``gmp_history``).

The log is skewed: one company can hold a large share of all rows. Per-name results
therefore use aggregates with partial (map-side) combining, and per-name ordered
scans are split by time bucket, with a small per-bucket summary carrying state
across bucket edges, so that no task ever holds a whole hot name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gmpflow.functions.numeric import null_if_nan, zero_if_missing
from gmpflow.functions.text import fiscal_year
from gmpflow.operators.asof import running_last
from gmpflow.operators.cleaning import listing_date_raw
from gmpflow.operators.feeds import keep_last, normalize_premium_feed
from gmpflow.session import materialize
from gmpflow.sources.payloads import ts_lit

_ORDER = ["date_time", "id"]


def latest_gmp_state(history: DataFrame) -> DataFrame:
    """Most recent (GMP, QIB) per name: greatest date_time, ties to the greatest id."""
    return history.groupBy("ipo_name").agg(
        F.max_by(F.struct("date_time", "gmp", "sub"), F.struct(*_ORDER)).alias("s"),
        F.count(F.lit(1)).alias("rows"),
    ).select("ipo_name", F.col("s.date_time").alias("last_time"), F.col("s.gmp").alias("gmp"),
             F.col("s.sub").alias("sub"), "rows")


def log_tail(history: DataFrame, since) -> DataFrame:
    """The rows of the change log that a run may still need, if it and its look-back lie at or after ``since``.

    These are all rows after that time and, for each name, its first row, its last row until then
    and the one with the greatest id. Change capture, momentum and new ids come out the same as from the
    whole log, but the size depends on the number of names and not on how long they have been logged.
    A tail can be cut again at a later time.
    """
    row, order = F.struct(*history.columns), F.struct(*_ORDER)
    kept = history.groupBy("ipo_name").agg(
        F.array(F.min_by(row, order), F.max_by(row, F.when(F.col("date_time") <= ts_lit(since), order)), F.max_by(row, "id")).alias("rows")
    )
    older = kept.select(F.explode("rows").alias("row")).where("row is not null").select("row.*")
    return older.where(F.col("date_time") <= ts_lit(since)).distinct().unionByName(history.where(F.col("date_time") > ts_lit(since)))


def name_momentum_state(history: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Per name, the past GMP for momentum at ``as_of``.

    Only rows at or before ``as_of`` count. ``past`` is the GMP of the last row at or
    before ``as_of - days``, else of the first row.
    """
    cut = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    h = history.filter(F.col("date_time") <= ts_lit(as_of))
    key = F.struct(*_ORDER)
    return h.groupBy("ipo_name").agg(
        F.max_by(F.col("gmp"), F.when(F.col("date_time") <= cut, key)).alias("past_last"),
        F.max(F.when(F.col("date_time") <= cut, F.lit(1))).alias("has_past"),
        F.min_by(F.col("gmp"), key).alias("first_gmp"),
    ).select("ipo_name", F.when(F.col("has_past") == 1, F.col("past_last")).otherwise(F.col("first_gmp")).alias("past"))


def momentum_asof(batch: DataFrame, history: DataFrame, as_of, days: int = 3,
                  name_col: str = "name", gmp_col: str = "gmp") -> DataFrame:
    """Add ``momentum`` = current GMP minus the as-of past GMP of the same name (0 without one)."""
    state = name_momentum_state(history, as_of, days)
    joined = batch.join(state, batch[name_col] == state["ipo_name"], "left")
    past_ok = F.col("past").isNotNull() & ~F.isnan("past")
    mom = F.when(past_ok, F.col(gmp_col) - F.col("past")).otherwise(F.lit(0.0))
    return joined.withColumn("momentum", mom).drop("ipo_name", "past")


def first_last_trend(master: DataFrame, history: DataFrame) -> DataFrame:
    """Per master row: last logged GMP minus first logged GMP of its exact name (0 without history)."""
    key = F.struct(*_ORDER)
    per_name = history.groupBy("ipo_name").agg(
        (zero_if_missing(F.max_by("gmp", key)) - zero_if_missing(F.min_by("gmp", key))).alias("gmp_trend")
    )
    joined = master.join(per_name, master["name"] == per_name["ipo_name"], "left")
    return joined.select("seq", "name", F.coalesce("gmp_trend", F.lit(0.0)).alias("gmp_trend"))


def daily_gmp_snapshot(history: DataFrame) -> DataFrame:
    """Last GMP and QIB of every name on every calendar day it was observed."""
    return (
        history.groupBy("ipo_name", F.to_date("date_time").alias("day"))
        .agg(F.max_by(F.struct("gmp", "sub"), F.struct(*_ORDER)).alias("s"), F.count(F.lit(1)).alias("observations"))
        .select("ipo_name", "day", F.col("s.gmp").alias("gmp"), F.col("s.sub").alias("sub"), "observations")
    )


def momentum_daily(history: DataFrame, days: int = 3) -> DataFrame:
    """Momentum of every name at the end of every day it was observed.

    Works on one summary row per (name, day), so a window over a name holds at most
    one row per calendar day, whatever the name's share of the log.
    """
    key = F.struct(*_ORDER)
    daily = history.groupBy("ipo_name", F.to_date("date_time").alias("day")).agg(
        F.max_by("gmp", key).alias("last_gmp"),
        F.min_by("gmp", key).alias("first_gmp"),
    )
    dnum = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w_name = Window.partitionBy("ipo_name").orderBy(dnum)
    past_frame = w_name.rangeBetween(Window.unboundedPreceding, -int(days))
    first_frame = w_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = daily.select(
        "ipo_name",
        "day",
        F.col("last_gmp").alias("current"),
        F.last("last_gmp").over(past_frame).alias("past_last"),
        F.count(F.lit(1)).over(past_frame).alias("past_n"),
        F.first("first_gmp").over(first_frame).alias("name_first"),
    )
    past = F.when(F.col("past_n") > 0, F.col("past_last")).otherwise(F.col("name_first"))
    ok = F.col("current").isNotNull() & ~F.isnan("current") & past.isNotNull() & ~F.isnan(past)
    return out.select("ipo_name", "day", F.when(ok, F.col("current") - past).otherwise(F.lit(0.0)).alias("momentum"))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Rows that repeat an earlier logged observation exactly (null = null, NaN = NaN), apart from id.

    Groups are exact repeats, so the window partitions stay tiny even for a hot name.
    """
    cols = ["ipo_name", "date_time", "gmp", "sub", "nifty_trend", "vix"]
    w = Window.partitionBy(*cols)
    return (
        history.withColumn("first_id", F.min("id").over(w))
        .filter(F.col("id") > F.col("first_id"))
        .select("id", "first_id", "ipo_name", "date_time")
    )


def late_history_rows(history: DataFrame, delay_seconds: int = 3600, block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose time lies more than ``delay`` before the greatest time landed earlier (by id).

    The running maximum over landing order is split into fixed id blocks: a small
    per-block maximum table gives each block the maximum of all earlier blocks, and a
    window inside each block finishes the job. No task sees more than one block.
    """
    h = history.select("id", "ipo_name", "date_time").withColumn("block", F.floor(F.col("id") / F.lit(block_rows)))
    blocks = h.groupBy("block").agg(F.max("date_time").alias("block_max"))
    prior = blocks.select(
        "block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"),
    )
    w = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    inner = h.withColumn("inner_max", F.max("date_time").over(w))
    joined = inner.join(prior, "block")
    high = F.greatest("inner_max", "prior_max")
    late = joined.filter(F.col("date_time") < high - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds)))
    lateness = F.unix_timestamp(high.cast("timestamp")) - F.unix_timestamp(F.col("date_time").cast("timestamp"))
    return late.select("id", "ipo_name", "date_time", lateness.cast("bigint").alias("lateness_seconds"))


def _moments(values: str, window: WindowSpec | None = None) -> Column:
    """Count, mean and sum of squared deviations of the values that aren't null, of a group or over a window."""
    count, mean, variance = (m if window is None else m.over(window) for m in (F.count(values), F.avg(values), F.var_pop(values)))
    return F.struct(count.alias("n"), mean.alias("mean"), (variance * count).alias("m2"))


def _merge_moments(a: Column, b: Column) -> Column:
    """The moments of two groups of values taken together; ``b`` must not be empty."""
    n, step = a["n"] + b["n"], b["mean"] - a["mean"]
    share = b["n"] / n
    return F.struct(n.alias("n"), (a["mean"] + step * share).alias("mean"), (a["m2"] + b["m2"] + step * step * a["n"] * share).alias("m2"))


def gmp_rolling_volatility(history: DataFrame, days: int = 7) -> DataFrame:
    """For every row, count, mean and sample stddev of its name's GMP over the preceding ``days``.

    The window is the range [t - days, t] (equal times included). It is put together from the row's own
    day up to the row, the whole days before, and the end of the day on which the window starts.
    Every scan is a running one over a single day of a name, so cost grows with the rows and not with
    the rows in a window, and a name with much of the log is dealt out by day.
    """
    day, span = 86400, int(days) * 86400
    secs = F.unix_timestamp(F.col("date_time").cast("timestamp"))
    base = history.select("id", "ipo_name", secs.alias("t"), null_if_nan("gmp").alias("g")).withColumn("day", F.floor(F.col("t") / day))
    of_day = Window.partitionBy("ipo_name", "day")
    upward, downward = (of_day.orderBy(o).rangeBetween(Window.unboundedPreceding, 0) for o in (F.col("t"), F.col("t").desc()))

    running = base.select("id", "ipo_name", "day", "t", _moments("g", upward).alias("until"), _moments("g", downward).alias("rest"))
    empty = F.lit(None).cast("struct<n: bigint, mean: double, m2: double>")
    own = running.select("id", "ipo_name", "day", "t", "until", empty.alias("rest"))
    first_days = running.select(F.lit(None).cast("long").alias("id"), "ipo_name", F.col("day") + int(days), F.col("t") + span, empty, "rest")
    joined = own.union(first_days).withColumn("rest", F.last("rest", ignorenulls=True).over(downward)).where("until is not null")

    whole = base.groupBy("ipo_name", "day").agg(_moments("g").alias("day_moments"))
    between = Window.partitionBy("ipo_name").orderBy("day").rangeBetween(1 - int(days), -1)
    whole = whole.select("ipo_name", "day", F.collect_list("day_moments").over(between).alias("whole_days"))

    parts = F.filter(F.concat("whole_days", F.array("rest", "until")), lambda m: m["n"] > 0)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    total = joined.join(whole, ["ipo_name", "day"]).select("id", F.aggregate(parts, start, _merge_moments).alias("m"))
    return total.select(
        "id",
        F.col("m.n").alias("n"),
        F.when(F.col("m.n") > 0, F.col("m.mean")).alias("mean"),
        F.when(F.col("m.n") >= 2, F.sqrt(F.col("m.m2") / (F.col("m.n") - 1))).alias("stddev"),
    )


def replay_change_log(history: DataFrame, bucket: str = "day") -> DataFrame:
    """Rows a change-only logger would keep, per name in (date_time, id) order.

    Rows with GMP and QIB both 0 are skipped; a row is kept when it is the name's
    first kept row or its (GMP, QIB) differs from the previous kept row's (null and
    NaN read as 0). Because a row that is not kept equals the last kept value, this
    is a lag over the non-skipped rows. The lag is computed per (name, time bucket),
    with the previous bucket's last value carried in from a small summary table.
    """
    g0, s0 = zero_if_missing("gmp"), zero_if_missing("sub")
    rows = history.select("id", "date_time", "ipo_name", "gmp", "sub", g0.alias("g0"), s0.alias("s0"))
    rows = rows.filter((F.col("g0") != 0) | (F.col("s0") != 0))
    rows = rows.withColumn("bucket", F.date_trunc(bucket, F.col("date_time").cast("timestamp")))
    key = F.struct(*_ORDER)
    last = rows.groupBy("ipo_name", "bucket").agg(F.max_by(F.struct("g0", "s0"), key).alias("last_val"))
    carried = last.select(
        "ipo_name", "bucket", F.lag("last_val").over(Window.partitionBy("ipo_name").orderBy("bucket")).alias("carry")
    )
    w = Window.partitionBy("ipo_name", "bucket").orderBy(*_ORDER)
    prev_in = F.lag(F.struct("g0", "s0")).over(w)
    scanned = rows.withColumn("prev_in", prev_in).join(carried, ["ipo_name", "bucket"], "left")
    prev = F.coalesce(F.col("prev_in"), F.col("carry"))
    keep = prev.isNull() | (prev.getField("g0") != F.col("g0")) | (prev.getField("s0") != F.col("s0"))
    return scanned.filter(keep).select("id", "date_time", "ipo_name", "gmp", "sub")


def fiscal_year_labels(history: DataFrame) -> DataFrame:
    return history.groupBy(fiscal_year("date_time").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("ipo_name").alias("names")
    )


def approx_distinct_names(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct names and the exact row count."""
    return history.groupBy(F.trunc(F.to_date("date_time"), "month").alias("month")).agg(
        F.approx_count_distinct("ipo_name", rsd).cast("bigint").alias("names"), F.count(F.lit(1)).alias("rows")
    )


def approx_gmp_percentiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fiscal year: approximate median and 90th percentile of GMP (rank error 1/accuracy)."""
    valid = history.filter(F.col("gmp").isNotNull() & ~F.isnan("gmp"))
    q = F.percentile_approx("gmp", [0.5, 0.9], accuracy)
    return valid.groupBy(fiscal_year("date_time").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("fiscal_year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def issue_versions(records: DataFrame) -> DataFrame:
    """Every state that the premium feed ever gave an issue, with the time for which it held.

    Each poll updates an issue's premium, and its price if there is one. Once an issue is Listed, its status and listing
    price stay, and so does its listing date if known; a later poll can only add one. Dates
    without a year are not taken. Issues without a name are left out.
    """
    dated = records.withColumn("with_year", listing_date_raw().rlike("^[0-9]{4}-"))
    rows = normalize_premium_feed(dated).where("name not in ('Unknown', '')")
    rows = rows.select(
        "name", "fetched_at", "payload_id", "pos", "gmp", "listing_price", (F.col("status") == "Listed").alias("listed"),
        F.when(F.col("issue_price") > 0, F.col("issue_price")).alias("price"), F.when(F.col("with_year"), F.col("listing_date")).alias("date"),
    )
    polls = materialize(keep_last(rows, ["name", "fetched_at"], [F.col("payload_id"), F.col("listed"), F.col("pos")]))
    listed_at = F.min(F.when(F.col("listed"), F.col("fetched_at")))
    fixed = polls.groupBy("name").agg(
        listed_at.alias("listed_at"), F.min_by("listing_price", F.when(F.col("listed"), F.col("fetched_at"))).alias("final_price"),
        F.when(listed_at.isNotNull(), F.greatest(listed_at, F.min(F.when(F.col("date").isNotNull(), F.col("fetched_at"))))).alias("dated_until"),
    )
    known = polls.drop("listing_price", "listed").join(fixed, "name")
    free = F.col("dated_until").isNull() | (F.col("fetched_at") <= F.col("dated_until"))
    order = ["fetched_at"]
    known = running_last(known, F.when(free, F.col("date")), "fetched_at", order, "listing_date", ("name",))
    known = running_last(known, F.col("price"), "fetched_at", order, "last_price", ("name",))
    listed = F.coalesce(F.col("fetched_at") >= F.col("listed_at"), F.lit(False))
    state = F.struct(
        F.coalesce("last_price", F.lit(0.0)).alias("issue_price"), "gmp", F.when(listed, F.col("final_price")).alias("listing_price"),
        "listing_date", F.when(listed, F.lit("Listed")).otherwise(F.lit("Upcoming")).alias("status"),
    )
    states = known.select("name", "fetched_at", state.alias("state"))
    before = running_last(states, F.col("state"), "fetched_at", order, "previous", ("name",), with_own=False)
    changes = materialize(before.where(~F.col("state").eqNullSafe(F.col("previous"))).drop("previous"))
    ends = running_last(changes, F.col("fetched_at"), "fetched_at", order, "started", ("name",), with_own=False)
    ends = ends.where("started is not null").select("name", F.col("started").alias("fetched_at"), F.col("fetched_at").alias("valid_to"))
    return changes.join(ends, ["name", "fetched_at"], "left").select("name", F.col("fetched_at").alias("valid_from"), "valid_to", "state.*")
