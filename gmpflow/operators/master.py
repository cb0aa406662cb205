"""Maintenance of the master table: conform, de-duplicate, restage, flag, fill, upsert, log changes.

The master holds one row per company name. An upsert is a full outer join of the
stored master with one refresh's batch on name, with one rule per column; the
change log gets the batch rows whose (GMP, QIB) differ from the last logged state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gmpflow.functions.numeric import above_zero, zero_if_missing
from gmpflow.functions.text import SECTOR_KEYWORDS, iso_date_text, keyword_flag, strip_fused_badge, utrim
from gmpflow.operators.feeds import keep_last
from gmpflow.operators.history import latest_gmp_state
from gmpflow.sources.payloads import attach_scalar, ts_lit
from gmpflow.schemas import IPO_MASTER

DOUBLE_COLUMNS = [f.name for f in IPO_MASTER.fields if f.dataType.simpleString() == "double"]
MASTER_COLUMNS = [f.name for f in IPO_MASTER.fields]


def conform_name(name: Column | str) -> Column:
    """Stored name without an exchange suffix (case-sensitive) or a fused status badge."""
    n = F.col(name) if isinstance(name, str) else name
    return strip_fused_badge(utrim(F.regexp_replace(n, r"(?sU)(NSE|BSE)\s*SME.*", "")))


def conform_master(master: DataFrame) -> DataFrame:
    """Bring a stored master to the current shape.

    Names lose exchange suffixes and fused badges; ``listing_date`` becomes a date
    (``0.0``, empty or other text give null); absent stage is Early; absent numbers 0.
    """
    absent = [field for field in IPO_MASTER.fields if field.name not in master.columns]
    master = master.withColumns({field.name: F.lit(None).cast(field.dataType) for field in absent})
    fills = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("avg_vix",)}
    out = master.withColumns(
        {
            "name": conform_name("name"),
            "listing_date": iso_date_text(F.col("listing_date").cast("string")),
            "data_stage": F.coalesce(F.col("data_stage"), F.lit("Early")),
            "sector_bonus": F.coalesce(F.col("sector_bonus"), F.lit(0)),
            **fills,
        }
    )
    return out


def reduce_duplicate_names(conformed: DataFrame) -> DataFrame:
    """One row per conformed name: the Listed row with the greatest seq, else the greatest seq.

    Adds ``first_seq`` (smallest seq of the group) and ``copies`` (rows merged).
    """
    cols = [c for c in conformed.columns if c != "name"]
    order = F.struct((F.col("status") == "Listed").cast("int"), F.col("seq"))
    agg = conformed.groupBy("name").agg(
        F.max_by(F.struct(*cols), order).alias("r"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("name", *[F.col(f"r.{c}").alias(c) for c in cols], "first_seq", "copies")


def restage(data_stage: Column, sub_qib: Column) -> Column:
    """Mature when QIB is above 0, else the given stage (Early when null)."""
    return F.when(above_zero(sub_qib), F.lit("Mature")).otherwise(F.coalesce(data_stage, F.lit("Early")))


def corrupted_rule(status: Column, qib: Column, nii: Column, retail: Column) -> Column:
    """Listed with all three subscription multiples 0 (null, NaN and junk as 0)."""
    return (
        (status == "Listed")
        & (zero_if_missing(qib) == 0)
        & (zero_if_missing(nii) == 0)
        & (zero_if_missing(retail) == 0)
    )


def classify_stage(master: DataFrame) -> DataFrame:
    stage = restage(F.col("data_stage"), F.col("sub_qib"))
    return master.withColumn("new_stage", stage).withColumn(
        "changed", ~F.col("new_stage").eqNullSafe(F.col("data_stage"))
    )


def flag_corrupted(master: DataFrame) -> DataFrame:
    staged = classify_stage(master)
    rule = corrupted_rule(F.col("status"), F.col("sub_qib"), F.col("sub_nii"), F.col("sub_retail"))
    return staged.withColumn("flagged", F.coalesce(rule, F.lit(False))).withColumn(
        "final_stage", F.when(F.col("flagged"), F.lit("Corrupted")).otherwise(F.col("new_stage"))
    )


def fill_defaults(master: DataFrame, columns=None) -> DataFrame:
    """Null or NaN doubles become 0.0; dates and text are left alone."""
    cols = columns or [c for c, t in master.dtypes if t == "double"]
    return master.withColumns({c: zero_if_missing(c) for c in cols})


def batch_one_per_name(batch: DataFrame) -> DataFrame:
    """One batch row per name: the last Listed row by position, else the last row."""
    return keep_last(batch, ["name"], [(F.col("status") == "Listed").cast("int"), F.col("pos")])


def upsert_master(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one refresh's enriched batch into the (conformed, de-duplicated) master.

    Only in master: unchanged. Only in batch: inserted with avg_vix 0 and a seq above
    all existing ones. In both, a stored row that is not Listed takes every batch
    value; a Listed row keeps its listing facts, keeps non-zero multiples and size
    over new zeros, and keeps its market context when its VIX is set. Then restage,
    flag corrupted rows and fill missing doubles with 0.
    """
    m = master.select(*MASTER_COLUMNS).alias("m")
    b = batch_one_per_name(batch).alias("b")
    max_seq = master.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("max_seq"))
    j = attach_scalar(m.join(b, F.col("m.name") == F.col("b.name"), "full_outer"), max_seq)
    in_m = F.col("m.seq").isNotNull()
    in_b = F.col("b.name").isNotNull()
    listed = in_m & (F.col("m.status") == "Listed")

    def pick(col: str, listed_value: Column | None = None) -> Column:
        new = F.col(f"b.{col}")
        old = F.col(f"m.{col}")
        merged = new if listed_value is None else F.when(listed, listed_value).otherwise(new)
        return F.when(~in_b, old).otherwise(F.when(in_m, merged).otherwise(new)).alias(col)

    def keep_nonzero(col: str) -> Column:
        new, old = F.col(f"b.{col}"), F.col(f"m.{col}")
        return F.when((zero_if_missing(new) == 0) & above_zero(old), old).otherwise(new)

    vix_frozen = above_zero(F.col("m.current_vix"))
    merged = j.select(
        F.when(in_m, F.col("m.seq")).otherwise(F.col("max_seq") + 1 + F.col("b.pos")).alias("seq"),
        F.coalesce(F.col("m.name"), F.col("b.name")).alias("name"),
        pick("issue_price"),
        pick("gmp"),
        pick("listing_price", F.col("m.listing_price")),
        pick("listing_date", F.col("m.listing_date")),
        pick("status", F.col("m.status")),
        pick("ipo_size_cr", keep_nonzero("ipo_size_cr")),
        pick("sub_qib", keep_nonzero("sub_qib")),
        pick("sub_nii", keep_nonzero("sub_nii")),
        pick("sub_retail", keep_nonzero("sub_retail")),
        pick("data_stage"),
        pick("nifty_trend_30d", F.when(vix_frozen, F.col("m.nifty_trend_30d")).otherwise(F.col("b.nifty_trend_30d"))),
        F.when(in_m, F.col("m.avg_vix")).otherwise(F.lit(0.0)).alias("avg_vix"),
        pick("current_vix", F.when(vix_frozen, F.col("m.current_vix")).otherwise(F.col("b.current_vix"))),
        pick("gmp_momentum"),
        pick("sector_bonus"),
    )
    stage = restage(F.col("data_stage"), F.col("sub_qib"))
    flagged = corrupted_rule(F.col("status"), F.col("sub_qib"), F.col("sub_nii"), F.col("sub_retail"))
    merged = merged.withColumn("data_stage", F.when(F.coalesce(flagged, F.lit(False)), F.lit("Corrupted")).otherwise(stage))
    return fill_defaults(merged, DOUBLE_COLUMNS)


def change_candidates(batch: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """The de-duplicated batch with a ``change`` label: skipped, logged or unchanged.

    State is the last logged (GMP, QIB) of each exact name at or before ``as_of``.
    """
    b = batch_one_per_name(batch)
    state = latest_gmp_state(history.filter(F.col("date_time") <= ts_lit(as_of))).select(
        F.col("ipo_name"), F.col("gmp").alias("state_gmp"), F.col("sub").alias("state_sub")
    )
    j = b.join(state, b["name"] == state["ipo_name"], "left")
    skipped = (F.col("gmp") == 0) & (F.col("sub_qib") == 0)
    differs = (
        F.col("ipo_name").isNull()
        | ~F.col("gmp").eqNullSafe(F.col("state_gmp"))
        | ~F.col("sub_qib").eqNullSafe(F.col("state_sub"))
    )
    label = F.when(skipped, F.lit("skipped")).when(differs, F.lit("logged")).otherwise(F.lit("unchanged"))
    return j.withColumn("change", label)


def capture_changes(batch: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """History rows to append: batch rows whose (GMP, QIB) changed since the last log of their name."""
    c = change_candidates(batch, history, as_of).filter(F.col("change") == "logged")
    return c.select(
        ts_lit(as_of).alias("date_time"),
        F.col("name").alias("ipo_name"),
        "gmp",
        F.col("sub_qib").alias("sub"),
        F.col("nifty_trend_30d").alias("nifty_trend"),
        F.col("current_vix").alias("vix"),
        "pos",
    )


def change_summary(batch: DataFrame, history: DataFrame, as_of) -> DataFrame:
    c = change_candidates(batch, history, as_of)
    return c.agg(
        F.count_if(F.col("change") == "logged").alias("logged"),
        F.count_if(F.col("change") == "unchanged").alias("unchanged"),
        F.count_if(F.col("change") == "skipped").alias("skipped"),
    )


def tag_sector_keywords(master: DataFrame, keywords=None) -> DataFrame:
    bonus = keyword_flag("name", keywords or SECTOR_KEYWORDS)
    return master.select(
        "seq", "name", bonus.alias("bonus"), F.col("sector_bonus").alias("stored"),
        bonus.eqNullSafe(F.col("sector_bonus")).alias("agrees"),
    )
