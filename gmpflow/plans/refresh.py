"""The refresh: landed feeds and market bars to a new master version and appended history rows.

State lives in two tables under a state folder: ``master/version=N`` (each refresh
writes a new version and never overwrites its own input) and ``history`` (append
only, partitioned by date). The enriched batch is written once and read back, which
cuts lineage and lets both the upsert and the change capture read the same rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow import schemas
from gmpflow.operators.enrich import enrich_premium_batch, enrichment_summary
from gmpflow.operators.history import log_tail
from gmpflow.operators.master import (
    capture_changes,
    change_summary,
    conform_master,
    fill_defaults,
    reduce_duplicate_names,
    upsert_master,
)
from gmpflow.sources.payloads import attach_scalar, latest_feed_snapshot, ts_lit, write_quarantine
from gmpflow.sources.tables import conform_columns, read_master_csv

#: Days that momentum looks back from a run.
MOMENTUM_DAYS = 3
MASTER_OUT = [f.name for f in schemas.MASTER_VERSION.fields]


def prepare_master(master: DataFrame) -> DataFrame:
    """Stored master as the upsert expects it: conformed names and dates, one row per name."""
    return reduce_duplicate_names(conform_master(master)).select(*MASTER_OUT)


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers written under ``folder`` (``version=N`` sub-folders)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_state_master(spark: SparkSession, state_dir: str) -> DataFrame | None:
    versions = list_versions(spark, f"{state_dir}/master")
    if not versions:
        return None
    return conform_columns(spark.read.parquet(f"{state_dir}/master/version={versions[-1]}"), schemas.MASTER_VERSION)


def read_state_history(spark: SparkSession, state_dir: str) -> DataFrame | None:
    from gmpflow.sources.tables import path_exists

    if not path_exists(spark, f"{state_dir}/history"):
        return None
    return conform_columns(spark.read.parquet(f"{state_dir}/history"), schemas.GMP_HISTORY)


def write_master_version(spark: SparkSession, master: DataFrame, state_dir: str) -> tuple[DataFrame, int]:
    """Write the master as the next version under ``state_dir``; the written rows and the version's number."""
    versions = list_versions(spark, f"{state_dir}/master")
    version = (versions[-1] + 1) if versions else 1
    out = f"{state_dir}/master/version={version}"
    master.select(*MASTER_OUT).write.mode("errorifexists").parquet(out)
    return conform_columns(spark.read.parquet(out), schemas.MASTER_VERSION), version


def import_master_csv(spark: SparkSession, path: str, state_dir: str) -> DataFrame:
    """Take over a master kept as a CSV file as the next stored version.

    Every record becomes a row, repeated names included. Numbers that are empty, NaN or unreadable,
    or whose column is absent, are 0.
    """
    rows = conform_master(read_master_csv(spark, path).withColumn("name", F.coalesce("name", F.lit(""))))
    rows = rows.withColumn("status", F.coalesce("status", F.lit("")))
    return write_master_version(spark, fill_defaults(rows), state_dir)[0]


def refresh(
    spark: SparkSession,
    payloads: DataFrame,
    bars: DataFrame,
    master: DataFrame,
    history: DataFrame,
    as_of,
    state_dir: str,
    export_csv: bool = True,
) -> dict:
    """Run one refresh at ``as_of`` and write its outputs under ``state_dir``.

    Returns a dict with the new ``master`` (read back from its version folder), the
    ``appended`` history rows, the batch ``summary`` and the ``changes`` counts, and
    the ``version`` written.
    """
    run = uuid.uuid4().hex[:8]
    write_quarantine(payloads, f"{state_dir}/quarantine/run={run}")

    snapshot = latest_feed_snapshot(payloads, as_of)
    batch_path = f"{state_dir}/batches/run={run}"
    enrich_premium_batch(snapshot, bars, history, as_of).write.mode("overwrite").parquet(batch_path)
    batch = spark.read.parquet(batch_path)

    # Changes are computed from the history as it stood before this run, and written
    # before anything is appended.
    changes = capture_changes(batch, history, as_of)
    max_id = history.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("max_id"))
    new_rows = attach_scalar(changes, max_id).select(
        (F.col("max_id") + 1 + F.col("pos")).alias("id"), "date_time", "ipo_name", "gmp", "sub", "nifty_trend", "vix"
    )
    staged = f"{state_dir}/staged_changes/run={run}"
    new_rows.write.mode("overwrite").parquet(staged)
    appended = spark.read.parquet(staged)
    n_logged = appended.count()

    prepared = prepare_master(master)
    written, version = write_master_version(spark, upsert_master(prepared, batch), state_dir)
    if export_csv:
        written.write.mode("overwrite").option("header", True).csv(f"{state_dir}/master_csv/version={version}")

    summaries = {"enrichment": enrichment_summary(batch), "changes": change_summary(batch, history, as_of)}
    for name, counts in summaries.items():  # before the append, after which nothing counts as changed
        counts.write.parquet(f"{state_dir}/summaries/{name}/run={run}")

    if n_logged:
        appended.withColumn("date", F.to_date("date_time")).write.mode("append").partitionBy("date").parquet(
            f"{state_dir}/history"
        )
    return {
        "master": written,
        "appended": appended,
        "summary": spark.read.parquet(f"{state_dir}/summaries/enrichment/run={run}"),
        "changes": spark.read.parquet(f"{state_dir}/summaries/changes/run={run}"),
        "version": version,
        "batch": batch,
    }


def refresh_in_state(spark: SparkSession, payloads: DataFrame, bars: DataFrame, seed_master: DataFrame,
                     seed_history: DataFrame, as_of, state_dir: str, export_csv: bool = False) -> dict:
    """Refresh against the state folder's latest master and log, seeding both on first use.

    Beside the log, each refresh leaves the part of it that later ones need (``log_tail``). The next refresh reads only
    that, unless it runs at an earlier time or the last one ended before it was written; then it reads the whole log.
    """
    master = read_state_master(spark, state_dir)
    if read_state_history(spark, state_dir) is None:
        seed_history.withColumn("date", F.to_date("date_time")).write.mode("append").partitionBy("date").parquet(
            f"{state_dir}/history"
        )
    since = look_back(as_of)
    hist = read_log_tail(spark, state_dir, since)
    hist = hist if hist is not None else read_state_history(spark, state_dir)
    out = refresh(spark, payloads, bars, master if master is not None else seed_master, hist, as_of, state_dir, export_csv)
    columns = schemas.GMP_HISTORY.fieldNames()
    tail = log_tail(hist.select(*columns).unionByName(out["appended"].select(*columns)), since)
    tail.withColumn("since", ts_lit(since)).write.parquet(f"{state_dir}/log_tail/version={out['version']}")
    return out


def look_back(as_of) -> str:
    """The earliest time that a run at ``as_of`` looks up in the change log."""
    return str(datetime.fromisoformat(str(as_of)) - timedelta(days=MOMENTUM_DAYS))


def read_log_tail(spark: SparkSession, state_dir: str, since: str) -> DataFrame | None:
    """What the last refresh left of the log, if it finished and its rows reach back to ``since``."""
    version = max(list_versions(spark, f"{state_dir}/master"), default=None)
    if version is None or version not in list_versions(spark, f"{state_dir}/log_tail"):
        return None
    tail = spark.read.parquet(f"{state_dir}/log_tail/version={version}")
    covered = tail.agg(F.max("since") <= ts_lit(since)).first()[0]
    return tail.drop("since") if covered else None
