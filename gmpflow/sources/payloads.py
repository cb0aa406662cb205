"""Landed report payloads: parsing, health states and record extraction.

A payload is one landed HTTP response whose body is normally
``{"reportTableData": [record, ...]}``. Bodies are parsed once with ``from_json``;
records come out with ``posexplode`` so their positions survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.functions.text import WHITE_SPACE

_TABLE_SCHEMA = "struct<reportTableData: array<string>>"
RECORD_CELLS = "map<string,string>"

# Default run time of one refresh when none is given.
DEFAULT_AS_OF = "2026-06-30 23:59:59"


def ts_lit(as_of) -> Column:
    """A naive timestamp literal from text or a datetime."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: rows with equal payload_id are exact copies.

    The columns that jobs filter by are part of the key, so that their filters reach the scan.
    """
    return payloads.dropDuplicates(["payload_id", "feed", "fetched_at", "http_status"])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``state``, ``reason``, ``record_count`` and the parsed ``table`` to each payload.

    ``reason`` is the first failing check: http, no_body, bad_json, no_table (null when
    readable). ``state`` is failed, empty or ok.
    """
    body_keys = F.expr("json_object_keys(body)")
    table = F.from_json("body", _TABLE_SCHEMA).getField("reportTableData")
    df = payloads.withColumn("table", F.when(F.col("http_status") == 200, table))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http"))
        .when(F.col("body").isNull() | ~F.col("body").rlike(f"[^{WHITE_SPACE}]"), F.lit("no_body"))
        .when(body_keys.isNull(), F.lit("bad_json"))
        .when(F.col("table").isNull(), F.lit("no_table"))
    )
    size = F.size("table")
    return (
        df.withColumn("reason", reason)
        .withColumn(
            "state",
            F.when(F.col("reason").isNotNull(), F.lit("failed")).when(size == 0, F.lit("empty")).otherwise(F.lit("ok")),
        )
        .withColumn("record_count", F.when(F.col("state") == "ok", size).otherwise(F.lit(0)).cast("int"))
    )


def readable(parsed: DataFrame) -> DataFrame:
    """Payloads whose table can be read, empty ones included."""
    return parsed.filter(F.col("reason").isNull())


def explode_records(parsed: DataFrame, keep=("payload_id", "feed", "report_id", "fetched_at")) -> DataFrame:
    """One row per object record of each readable payload; ``pos`` is its array position.

    Elements that are not objects are skipped but keep their positions. Cells are
    text: strings as in the body, numbers and booleans as JSON text, null as null.
    """
    return explode_tables(readable(parsed), keep)


def explode_tables(payloads: DataFrame, keep=("payload_id", "feed", "report_id", "fetched_at")) -> DataFrame:
    """``explode_records`` for payloads that are known to be readable, which spares checking their bodies again."""
    cells = F.transform("table", lambda element: F.from_json(element, RECORD_CELLS))
    rows = payloads.select(*keep, F.posexplode(cells).alias("pos", "cells")).filter(F.col("cells").isNotNull())
    return rows.select(*keep[:1], F.col("pos").cast("int").alias("pos"), *keep[1:], "cells")


def feed_records(payloads: DataFrame) -> DataFrame:
    """Every record of every distinct readable payload: one row per (payload_id, pos)."""
    recs = explode_records(parse_payloads(distinct_payloads(payloads)))
    return recs.select("payload_id", "pos", "feed", "report_id", "fetched_at", "cells")


def unparsable_count(payloads: DataFrame) -> DataFrame:
    """Number of distinct payloads whose body does not parse into a record table."""
    parsed = parse_payloads(distinct_payloads(payloads))
    return parsed.agg(F.count_if(F.col("reason").isin("bad_json", "no_table")).alias("unparsable"))


def payload_health(payloads: DataFrame) -> DataFrame:
    """State (failed, empty, ok), record count and first eight keys of the first record."""
    parsed = parse_payloads(distinct_payloads(payloads))
    first = F.get(F.col("table"), 0)
    keys = F.when(
        (F.col("state") == "ok") & first.isNotNull(),
        F.coalesce(F.slice(F.expr("json_object_keys(get(table, 0))"), 1, 8), F.array().cast("array<string>")),
    ).otherwise(F.array().cast("array<string>"))
    return parsed.select(
        "payload_id", "feed", "fetched_at", "http_status", "state", "record_count", keys.alias("first_keys")
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Distinct payloads that cannot be read, each with the first reason it fails."""
    parsed = parse_payloads(distinct_payloads(payloads))
    return parsed.filter(F.col("reason").isNotNull()).select(
        "payload_id", "feed", "fetched_at", "landed_at", "http_status", "reason", "body"
    )


def write_quarantine(payloads: DataFrame, path: str) -> DataFrame:
    """Write unreadable payloads to their own folder, partitioned by reason; return them."""
    q = quarantine(payloads)
    q.write.mode("overwrite").partitionBy("reason").parquet(path)
    schema = "payload_id bigint, feed string, fetched_at timestamp_ntz, landed_at timestamp_ntz, " \
             "http_status int, body string, reason string"
    return q.sparkSession.read.schema(schema).parquet(path).select(
        "payload_id", "feed", "fetched_at", "landed_at", "http_status", "reason", "body"
    )


def latest_readable(payloads: DataFrame, as_of) -> DataFrame:
    """Per feed, the readable payload with the greatest fetched_at at or before ``as_of``.

    Ties go to the greater payload_id. Payloads are ranked by their times alone. Bodies are parsed from the latest
    one backwards, a few at a time, and only for feeds that have no readable one yet.
    """
    landed = payloads.filter((F.col("fetched_at") <= ts_lit(as_of)) & (F.col("http_status") == 200))
    latest = Window.partitionBy("feed").orderBy(F.desc("fetched_at"), F.desc("payload_id"))
    chosen: dict[str, int] = {}
    tried, step = 0, 2
    while True:
        marks = landed.select("feed", "fetched_at", "payload_id").where(~F.col("feed").isin([*chosen])).distinct()
        ranked = marks.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= tried + step)
        ids = [row["payload_id"] for row in ranked.where(F.col("place") > tried).collect()]  # at most ``step`` for each feed
        if not ids:
            break
        parsed = readable(parse_payloads(landed.where(F.col("payload_id").isin(ids))))
        best = parsed.groupBy("feed").agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
        chosen.update((row["feed"], row["payload_id"]) for row in best.collect())
        tried, step = tried + step, min(4 * step, 2048)
    return readable(parse_payloads(distinct_payloads(landed.where(F.col("payload_id").isin([*chosen.values()])))))


def latest_feed_snapshot(payloads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records of each feed's latest readable payload at ``as_of``: one refresh's input."""
    chosen = latest_readable(payloads, as_of)
    recs = explode_records(chosen)
    return recs.select("feed", "payload_id", "pos", "fetched_at", "cells")


def feed_poll_status(catalog: DataFrame, payloads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each expected feed, the state of its latest payload at ``as_of`` and an all-ok flag."""
    landed = payloads.filter(F.col("fetched_at") <= ts_lit(as_of))
    last = landed.groupBy("feed").agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    # only the bodies of the latest payloads are parsed
    health = payload_health(landed.join(last, ["feed", "payload_id"], "left_semi"))
    latest = health.select("feed", F.struct("payload_id", "state", "record_count").alias("p"))
    joined = catalog.select("report_id", "feed").join(latest, "feed", "left")
    state = F.coalesce(F.col("p.state"), F.lit("missing"))
    out = joined.select(
        "report_id",
        "feed",
        F.col("p.payload_id").alias("payload_id"),
        state.alias("state"),
        F.coalesce(F.col("p.record_count"), F.lit(0)).cast("int").alias("record_count"),
    )
    all_ok = out.agg(F.coalesce(F.bool_and(F.col("state") == "ok"), F.lit(True)).alias("all_ok"))
    return attach_scalar(out, all_ok)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Give every row of ``df`` the columns of a one-row aggregate (a broadcast join on a constant)."""
    key = "__scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)
