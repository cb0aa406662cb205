"""The refresh applied to many polls at once, in time order, as one set-based job.

Running the refresh once per poll costs one full Spark job per poll. But the refresh
state that one poll hands the next is narrow: per name, the last logged (GMP, QIB),
the GMP history for momentum, and the master row. So all polls are replayed together:

1. **Runs.** Payloads are grouped into polls by session windows over ``fetched_at``.
   Each poll is one run at its latest fetch time. Every run takes, per feed, the
   latest readable payload fetched by then: an as-of lookup done with a window over
   payload and run markers, one partition per feed.
2. **Enrichment** of every run's premium records. This is the single-refresh logic
   with the run as an extra join key. Distinct name pairs are scored once for all runs.
3. **Change capture.** A batch row is logged when its (GMP, QIB) differs from the
   state before it. That state is the later of the stored history's last row at or
   before the run (an as-of lookup) and the previous eligible batch row of the name.
   An unlogged row always equals the state, so the previous row stands in for it.
4. **Momentum** is looked up as of ``run - 3 days`` in the stored history plus the
   rows logged by earlier runs. It does not feed back into step 3.
5. **Master fold.** Per name, the stored row and the batch rows in run order fold by
   the upsert rules. A row stays fully overwritten until it is first Listed. After
   that, listing facts are frozen, multiples keep their last non-zero value, and
   market context keeps its first set volatility level. Stage, momentum and prices
   follow the last row.

As-of lookups into the stored history never sort a whole name. Each history row is
assigned, through a per-day calendar of cut times (an equi-join), to the first cut at
or after it. Per-(name, cut) aggregates with map-side combining reduce that, and only
those few rows per name meet in a window. A hot name therefore costs no more task
memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.functions.numeric import above_zero, zero_if_missing
from gmpflow.functions.text import keyword_flag
from gmpflow.operators.asof import running_last
from gmpflow.operators.enrich import FUND_CUTOFF, PRICE_CUTOFF, SUB_CUTOFF
from gmpflow.operators.feeds import (
    keep_last,
    normalize_fundamentals_feed,
    normalize_premium_feed,
    normalize_price_feed,
    normalize_subscription_feed,
)
from gmpflow.operators.market import market_context
from gmpflow.operators.master import DOUBLE_COLUMNS, corrupted_rule, fill_defaults, restage
from gmpflow.operators.matching import link_names_by
from gmpflow.plans.refresh import MASTER_OUT, prepare_master
from gmpflow.session import materialize
from gmpflow.sources.payloads import distinct_payloads, explode_tables, parse_payloads, readable

RUN = "run_at"
# The five report feeds that one poll fetches.
FEEDS = ("premium", "subscription", "fund_sme", "fund_mainboard", "price")
HISTORY_OUT = ["id", "date_time", "ipo_name", "gmp", "sub", "nifty_trend", "vix"]


def poll_runs(payloads: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per poll: payloads fetched within ``gap`` of each other form one poll.

    A poll runs at its latest fetch time (``run_at``).
    """
    d = distinct_payloads(payloads).select(F.col("fetched_at").cast("timestamp").alias("t"))
    s = d.groupBy(F.session_window("t", gap).alias("w")).agg(F.max("t").alias("t"))
    return s.select(F.col("t").cast("timestamp_ntz").alias(RUN))


def requested_runs(payloads: DataFrame, polls: DataFrame) -> DataFrame:
    """``run_at, poll_id`` for each recorded poll: it runs at the latest fetch time of its payloads.

    Of polls with the same time only the first is a run: the others see the same payloads and change nothing.
    """
    fetched = distinct_payloads(payloads).join(polls.select("payload_id", "poll_id").distinct(), "payload_id")
    return fetched.groupBy("poll_id").agg(F.max("fetched_at").alias(RUN)).groupBy(RUN).agg(F.min("poll_id").alias("poll_id"))


def chosen_payloads(readable_payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run, feed), the readable payload with the greatest (fetched_at, payload_id) at or before the run."""
    marks = readable_payloads.select("feed", F.col("fetched_at").alias("t"), F.lit(0).alias("kind"), "payload_id")
    run_marks = runs.select(
        F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"),
        F.col(RUN).alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("payload_id"),
    )
    tagged = running_last(marks.unionByName(run_marks), F.col("payload_id"), "t", ["t", "kind", "payload_id"], "chosen", ("feed",))
    return tagged.filter((F.col("kind") == 1) & F.col("chosen").isNotNull()).select(
        F.col("t").alias(RUN), "feed", F.col("chosen").alias("payload_id")
    )


def _by_run(df: DataFrame, chosen: DataFrame, feeds) -> DataFrame:
    """Attach ``run_at`` to rows keyed by payload_id (a payload can serve several runs)."""
    c = chosen.filter(F.col("feed").isin(*feeds)).select(RUN, "payload_id")
    return df.join(c, "payload_id")


def run_sides(payloads: DataFrame, runs: DataFrame) -> dict:
    """Typed feed sides of every run: each payload is normalised once, then mapped to its runs."""
    parsed = parse_payloads(distinct_payloads(payloads))
    marks = materialize(readable(parsed).select("feed", "fetched_at", "payload_id"))
    chosen = materialize(chosen_payloads(marks, runs))
    used = parsed.join(chosen.select("payload_id").distinct(), "payload_id", "left_semi")
    records = materialize(explode_tables(used))

    prem = _by_run(normalize_premium_feed(records), chosen, ["premium"])
    sub = keep_last(
        normalize_subscription_feed(records).select("payload_id", "name", "pos", "price", "qib", "nii", "retail", "size_cr"),
        ["payload_id", "name"], [F.col("pos")],
    )
    sub = _by_run(sub, chosen, ["subscription"]).drop("payload_id")
    fund = normalize_fundamentals_feed(records).withColumn(
        "segment_rank", F.when(F.col("source_type") == "SME", F.lit(0)).otherwise(F.lit(1))
    )
    fund = keep_last(
        _by_run(fund, chosen, ["fund_sme", "fund_mainboard"]).select(
            RUN, "name", "source_type", "size_cr", "qib", "nii", "retail", "segment_rank", "pos"),
        [RUN, "name"], [F.col("segment_rank"), F.col("pos")],
    )
    price = _by_run(normalize_price_feed(records), chosen, ["price"]).select(RUN, "name", "price")
    return {k: materialize(v) for k, v in
            {"premium": prem, "subscription": sub, "fundamentals": fund, "price": price}.items()}


def enrich_runs(payloads: DataFrame, runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Every run's enriched premium batch, without momentum (which needs the replayed log)."""
    sides = run_sides(payloads, runs)
    prem, sub, fund, price = sides["premium"], sides["subscription"], sides["fundamentals"], sides["price"]
    k = [RUN]
    sub_link = materialize(link_names_by(prem, sub, SUB_CUTOFF, k).select(RUN, "name", F.col("matched_name").alias("sub_name")))
    # fundamentals and prices are looked up only where the better sources have nothing
    without_sub = prem.join(sub_link, [RUN, "name"], "left_anti")
    fund_link = link_names_by(without_sub, fund, FUND_CUTOFF, k).select(RUN, "name", F.col("matched_name").alias("fund_name"))
    priced = sub.where("price != 0").select(RUN, F.col("name").alias("sub_name")).join(sub_link, [RUN, "sub_name"])
    without_price = prem.where("coalesce(issue_price, 0) = 0").join(priced, [RUN, "name"], "left_anti")
    price_link = link_names_by(without_price, price, PRICE_CUTOFF, k).select(RUN, "name", F.col("matched_name").alias("price_name"))
    s = sub.select(RUN, F.col("name").alias("sub_name"), F.col("price").alias("p1"),
                   F.struct("size_cr", "qib", "nii", "retail").alias("sub_block"))
    f = fund.select(RUN, F.col("name").alias("fund_name"), "source_type",
                    F.struct("size_cr", "qib", "nii", "retail").alias("fund_block"))
    p = price.select(RUN, F.col("name").alias("price_name"), F.col("price").alias("p2"))
    j = (
        prem.select(RUN, "pos", "name", F.col("issue_price").alias("p0"), "gmp", "listing_price", "listing_date", "status")
        .join(sub_link, [RUN, "name"], "left").join(s, [RUN, "sub_name"], "left")
        .join(fund_link, [RUN, "name"], "left").join(f, [RUN, "fund_name"], "left")
        .join(price_link, [RUN, "name"], "left").join(p, [RUN, "price_name"], "left")
    )
    has_sub, has_fund = F.col("sub_name").isNotNull(), F.col("fund_name").isNotNull()
    zeros = F.struct(*[F.lit(0.0).alias(c) for c in ("size_cr", "qib", "nii", "retail")])
    block = F.when(has_sub, F.col("sub_block")).when(has_fund, F.col("fund_block")).otherwise(zeros)

    def nz(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) != 0

    price_source = (F.when(nz("p0"), F.lit("premium")).when(nz("p1"), F.lit("subscription"))
                    .when(nz("p2"), F.lit("price")).otherwise(F.lit("none")))
    issue = F.when(nz("p0"), F.col("p0")).when(nz("p1"), F.col("p1")).when(nz("p2"), F.col("p2")).otherwise(F.lit(0.0))
    ctx = market_context(bars, runs.select(F.to_date(RUN).alias("as_of")).distinct())
    out = j.withColumn("as_of", F.to_date(RUN)).join(F.broadcast(ctx), "as_of", "left")
    return out.select(
        RUN, "pos", "name", issue.alias("issue_price"), price_source.alias("price_source"), "gmp",
        "listing_price", "listing_date", "status",
        F.when(has_sub, F.lit("subscription")).when(has_fund, F.lit("fundamentals")).otherwise(F.lit("none")).alias("source"),
        F.when(has_sub, F.col("sub_name")).when(has_fund, F.col("fund_name")).alias("matched_name"),
        F.when(has_fund & ~has_sub, F.col("source_type")).alias("fund_source_type"),
        block.getField("size_cr").alias("ipo_size_cr"), block.getField("qib").alias("sub_qib"),
        block.getField("nii").alias("sub_nii"), block.getField("retail").alias("sub_retail"),
        F.col("trend").alias("nifty_trend_30d"), F.col("vix").alias("current_vix"),
        keyword_flag("name").alias("sector_bonus"),
        F.when(block.getField("qib") > 0, F.lit("Mature")).otherwise(F.lit("Early")).alias("data_stage"),
    )


# --- as-of lookups into the stored history ------------------------------------------

def _cut_calendar(cuts: DataFrame, first_day: Column) -> DataFrame:
    """Per calendar day: the sorted cuts on that day and the first cut on a later day.

    One row per day of the span, so its size is bounded by the span, not the data.
    """
    per_day = cuts.groupBy(F.to_date("c").alias("day")).agg(
        F.array_sort(F.collect_list("c")).alias("cs"), F.min("c").alias("first_c")
    )
    span = per_day.agg(F.max("day").alias("last_day"))
    days = span.select(F.explode(F.sequence(first_day, F.col("last_day"))).alias("day"))
    w = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    cal = days.join(per_day, "day", "left").withColumn("next_c", F.last("first_c", ignorenulls=True).over(w))
    return cal.select("day", F.coalesce("cs", F.array().cast("array<timestamp_ntz>")).alias("cs"), "next_c")


def bucket_by_cut(history: DataFrame, cuts: DataFrame) -> DataFrame:
    """Give each history row ``c``: the first cut at or after its time (rows after the last cut drop out)."""
    first_day = history.agg(F.min(F.to_date("date_time")).alias("d")).first()["d"]
    if first_day is None:
        return history.withColumn("c", F.lit(None).cast("timestamp_ntz")).limit(0)
    cal = _cut_calendar(cuts, F.lit(first_day))
    j = history.withColumn("day", F.to_date("date_time")).join(cal, "day")
    later = F.filter("cs", lambda x: x >= F.col("date_time"))
    c = F.when(F.size(later) > 0, F.get(later, 0)).otherwise(F.col("next_c"))
    return j.withColumn("c", c).filter(F.col("c").isNotNull()).drop("day", "cs", "next_c")


def last_rows_at_cuts(history: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query ``(ipo_name, c)``, the stored row with the greatest (date_time, id) at or before ``c``.

    Returns ``ipo_name, c, last`` where ``last`` is ``struct(date_time, id, gmp, sub)``
    or null.
    """
    cuts = queries.select("c").distinct()
    b = bucket_by_cut(history, cuts)
    per = b.groupBy("ipo_name", "c").agg(
        F.max_by(F.struct("date_time", "id", "gmp", "sub"), F.struct("date_time", "id")).alias("row")
    )
    marks = per.select("ipo_name", "c", F.lit(0).alias("kind"), "row")
    asks = queries.select("ipo_name", "c", F.lit(1).alias("kind"),
                          F.lit(None).cast("struct<date_time:timestamp_ntz,id:bigint,gmp:double,sub:double>").alias("row"))
    w = Window.partitionBy("ipo_name").orderBy("c", "kind").rowsBetween(Window.unboundedPreceding, 0)
    u = marks.unionByName(asks).withColumn("last", F.last("row", ignorenulls=True).over(w))
    return u.filter(F.col("kind") == 1).select("ipo_name", "c", "last").distinct()


def _later(a: Column, b: Column) -> Column:
    """The later of two (time, ...) structs, ``b`` winning ties; either may be null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).when(b.getField("t") >= a.getField("t"), b).otherwise(a)


# --- replay ----------------------------------------------------------------------------

def replay(payloads: DataFrame, runs: DataFrame, bars: DataFrame, master: DataFrame,
           history: DataFrame, momentum_days: int = 3) -> dict:
    """Apply the refresh for every run in ``runs`` (column ``run_at``), in time order.

    Returns ``master`` (the new master in its stored shape), ``appended`` (history rows
    to add, with their ids) and ``batch`` (every run's enriched batch).
    """
    runs = materialize(runs.select(RUN).distinct())
    enriched = materialize(enrich_runs(payloads, runs, bars))
    one = keep_last(enriched, [RUN, "name"], [(F.col("status") == "Listed").cast("int"), F.col("pos")])

    # 3. change capture
    state = last_rows_at_cuts(history, one.select(F.col("name").alias("ipo_name"), F.col(RUN).alias("c")))
    eligible = ~F.coalesce((F.col("gmp") == 0) & (F.col("sub_qib") == 0), F.lit(False))
    w_name = Window.partitionBy("name").orderBy(RUN)
    prev = F.last(F.when(eligible, F.struct(F.col(RUN).alias("t"), "gmp", F.col("sub_qib").alias("sub"))),
                  ignorenulls=True).over(w_name.rowsBetween(Window.unboundedPreceding, -1))
    stored = F.struct(F.col("last.date_time").alias("t"), F.col("last.gmp").alias("gmp"), F.col("last.sub").alias("sub"))
    cap = (
        one.join(state, (one["name"] == state["ipo_name"]) & (one[RUN] == state["c"]), "left")
        .withColumn("stored", F.when(F.col("last").isNotNull(), stored))
        .withColumn("prev", prev)
    )
    st = _later(F.col("stored"), F.col("prev"))
    differs = st.isNull() | ~F.col("gmp").eqNullSafe(st.getField("gmp")) | ~F.col("sub_qib").eqNullSafe(st.getField("sub"))
    cap = cap.withColumn("logged", eligible & differs).drop("ipo_name", "c", "last", "stored", "prev")
    cap = materialize(cap)

    # History ids: each run continues after the greatest id so far.
    max_id = history.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("m")).first()["m"]
    per_run = cap.filter("logged").groupBy(RUN).agg((F.max("pos") + 1).alias("width"))
    offs = per_run.withColumn(
        "base", F.lit(max_id) + F.coalesce(F.sum("width").over(
            Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    appended = cap.filter("logged").join(offs.select(RUN, "base"), RUN).select(
        (F.col("base") + 1 + F.col("pos")).cast("long").alias("id"), F.col(RUN).alias("date_time"),
        F.col("name").alias("ipo_name"), "gmp", F.col("sub_qib").alias("sub"),
        F.col("nifty_trend_30d").alias("nifty_trend"), F.col("current_vix").alias("vix"),
    )

    # 4. momentum at run - days, over stored rows plus rows logged by earlier runs
    shift = F.expr(f"INTERVAL {int(momentum_days)} DAYS")
    asks = one.select(F.col("name").alias("ipo_name"), (F.col(RUN) - shift).alias("c"), F.col(RUN))
    past_stored = last_rows_at_cuts(history, asks.select("ipo_name", "c"))
    first_stored = history.groupBy("ipo_name").agg(
        F.min_by(F.struct(F.col("date_time").alias("t"), "gmp"), F.struct("date_time", "id")).alias("first_stored")
    )
    secs = F.col(RUN).cast("timestamp").cast("long")
    w_secs = Window.partitionBy("name").orderBy(secs)
    logged_row = F.when(F.col("logged"), F.struct(F.col(RUN).alias("t"), "gmp"))
    lk = cap.select(
        RUN, "name",
        F.last(logged_row, ignorenulls=True).over(
            w_secs.rangeBetween(Window.unboundedPreceding, -int(momentum_days) * 86400)).alias("past_logged"),
        F.first(logged_row, ignorenulls=True).over(w_name.rowsBetween(Window.unboundedPreceding, -1)).alias("first_logged"),
    )
    ps = past_stored.select("ipo_name", "c", F.when(F.col("last").isNotNull(), F.struct(
        F.col("last.date_time").alias("t"), F.col("last.gmp").alias("gmp"))).alias("past_stored"))
    mom = (
        asks.join(ps, ["ipo_name", "c"], "left")
        .join(first_stored, "ipo_name", "left")
        .join(lk.withColumnRenamed("name", "ipo_name"), ["ipo_name", RUN], "left")
    )
    fs = F.when(F.col("first_stored.t") <= F.col(RUN), F.col("first_stored"))
    first = F.when(fs.isNull(), F.col("first_logged")).when(F.col("first_logged").isNull(), fs).when(
        F.col("first_logged.t") < fs.getField("t"), F.col("first_logged")).otherwise(fs)
    past = _later(F.col("past_stored"), F.col("past_logged"))
    past_gmp = F.when(past.isNotNull(), past.getField("gmp")).otherwise(first.getField("gmp"))
    mom = mom.select(F.col("ipo_name").alias("name"), RUN, past_gmp.alias("past_gmp"))
    past_ok = F.col("past_gmp").isNotNull() & ~F.isnan("past_gmp")
    batch = enriched.join(mom, ["name", RUN], "left").withColumn(
        "gmp_momentum", F.when(past_ok, F.col("gmp") - F.col("past_gmp")).otherwise(F.lit(0.0))
    ).drop("past_gmp")
    one_m = cap.join(mom, ["name", RUN], "left").withColumn(
        "gmp_momentum", F.when(past_ok, F.col("gmp") - F.col("past_gmp")).otherwise(F.lit(0.0))
    )

    # 5. master fold
    new_master = fold_master(prepare_master(master), one_m)
    return {"master": new_master, "appended": appended, "batch": batch, "captured": cap}


def fold_master(prepared: DataFrame, rows: DataFrame) -> DataFrame:
    """Fold one batch row per (run, name), in run order, into the prepared master by the upsert rules."""
    values = ["issue_price", "gmp", "listing_price", "listing_date", "status", "ipo_size_cr", "sub_qib", "sub_nii",
              "sub_retail", "data_stage", "nifty_trend_30d", "current_vix", "gmp_momentum", "sector_bonus"]
    seed = prepared.select(
        "name", F.lit(None).cast("timestamp_ntz").alias(RUN), F.lit(0).alias("is_batch"), "seq", "avg_vix",
        F.lit(None).cast("int").alias("pos"), *values)
    batch = rows.select(
        "name", RUN, F.lit(1).alias("is_batch"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("double").alias("avg_vix"), "pos", *values)
    u = seed.unionByName(batch).withColumn("ord", F.struct("is_batch", RUN))
    listed = F.col("status") == "Listed"
    first_listed = u.groupBy("name").agg(F.min(F.when(listed, F.col("ord"))).alias("l_ord"))
    u = u.join(first_listed, "name")
    after = F.col("l_ord").isNotNull() & (F.col("ord") >= F.col("l_ord"))
    row = F.struct(*[F.col(c) for c in values])

    def last_nonzero(c: str) -> Column:
        return F.max_by(F.struct(F.col("ord"), zero_if_missing(c).alias("v")),
                        F.when(after & (zero_if_missing(c) != 0), F.col("ord")))

    aggs = [
        F.max_by(row, "ord").alias("last"),
        F.max(F.when(after, F.col("ord"))).alias("last_after"),
        F.max_by(F.struct("listing_price", "listing_date"), F.when(F.col("ord") == F.col("l_ord"), F.col("ord"))).alias("at_l"),
        F.min_by(F.struct("nifty_trend_30d", "current_vix"),
                 F.when(after & above_zero("current_vix"), F.col("ord"))).alias("vix_set"),
        F.max_by(F.struct("nifty_trend_30d", "current_vix"), F.when(after, F.col("ord"))).alias("ctx_last"),
        F.max(F.when(F.col("is_batch") == 0, F.col("seq"))).alias("seq"),
        F.max(F.when(F.col("is_batch") == 0, F.col("avg_vix"))).alias("avg_vix"),
        F.max((F.col("is_batch") == 0).cast("int")).alias("in_master"),
        F.min_by(F.struct(RUN, "pos"), F.when(F.col("is_batch") == 1, F.col(RUN))).alias("inserted"),
        F.first("l_ord").alias("l_ord"),
    ] + [last_nonzero(c).alias(f"nz_{c}") for c in ("ipo_size_cr", "sub_qib", "sub_nii", "sub_retail")]
    g = u.groupBy("name").agg(*aggs)
    has_l = F.col("l_ord").isNotNull()

    def kept(c: str) -> Column:
        nz = F.col(f"nz_{c}")
        after_value = F.when(nz.isNull(), F.lit(0.0)).when(
            (nz.getField("ord") == F.col("last_after")) | (nz.getField("v") > 0), nz.getField("v")
        ).otherwise(F.lit(0.0))
        return F.when(has_l, after_value).otherwise(F.col(f"last.{c}")).alias(c)

    ctx = F.coalesce(F.col("vix_set"), F.col("ctx_last"))
    folded = g.select(
        "name", "seq", "inserted", "in_master", "avg_vix",
        F.col("last.issue_price").alias("issue_price"), F.col("last.gmp").alias("gmp"),
        F.when(has_l, F.col("at_l.listing_price")).otherwise(F.col("last.listing_price")).alias("listing_price"),
        F.when(has_l, F.col("at_l.listing_date")).otherwise(F.col("last.listing_date")).alias("listing_date"),
        F.when(has_l, F.lit("Listed")).otherwise(F.col("last.status")).alias("status"),
        kept("ipo_size_cr"), kept("sub_qib"), kept("sub_nii"), kept("sub_retail"),
        F.col("last.data_stage").alias("data_stage"),
        F.when(has_l, ctx.getField("nifty_trend_30d")).otherwise(F.col("last.nifty_trend_30d")).alias("nifty_trend_30d"),
        F.when(has_l, ctx.getField("current_vix")).otherwise(F.col("last.current_vix")).alias("current_vix"),
        F.col("last.gmp_momentum").alias("gmp_momentum"), F.col("last.sector_bonus").alias("sector_bonus"),
    )

    # Names first seen in a batch get seq after everything stored before their run.
    max_seq = prepared.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("m")).first()["m"]
    new = folded.filter(F.col("in_master").isNull() | (F.col("in_master") == 0))
    widths = new.groupBy(F.col(f"inserted.{RUN}").alias(RUN)).agg((F.max("inserted.pos") + 1).alias("width"))
    offs = widths.withColumn("base", F.lit(max_seq) + F.coalesce(F.sum("width").over(
        Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    folded = folded.join(offs.select(F.col(RUN).alias("ins_run"), "base"),
                         F.col("inserted").getField(RUN) == F.col("ins_run"), "left")
    seq = F.when(F.col("in_master") == 1, F.col("seq")).otherwise(F.col("base") + 1 + F.col("inserted.pos"))
    folded = folded.withColumn("seq", seq.cast("long")).withColumn(
        "avg_vix", F.when(F.col("in_master") == 1, F.col("avg_vix")).otherwise(F.lit(0.0)))
    stage = restage(F.col("data_stage"), F.col("sub_qib"))
    flagged = corrupted_rule(F.col("status"), F.col("sub_qib"), F.col("sub_nii"), F.col("sub_retail"))
    folded = folded.withColumn("data_stage", F.when(F.coalesce(flagged, F.lit(False)), F.lit("Corrupted")).otherwise(stage))
    return fill_defaults(folded, DOUBLE_COLUMNS).select(*MASTER_OUT)
