"""Streaming refresh: each micro-batch of newly landed payloads refreshes the master and history.

State lives in tables, not in the state store, under ``state_dir``:

- ``payloads/batch_id=N``: the payloads that batch N landed, each with whether it can be read.
  A later batch reads only their ids and times, and the bodies of those few that one of its polls
  falls back to because a feed failed;
- ``master/batch_id=N``: the master after batch N (each batch reads the latest one
  below its own id, else the seed master);
- ``log_tail/batch_id=N``: the rows of the change log that batches after N need, unless they hold
  a poll from before; such a late one reads the whole log;
- ``history/batch_id=N``: the change-log rows that batch N appended (each batch reads
  the seed log plus all earlier batches' rows).

Every write goes to the batch's own folder with overwrite, and each batch reads only
state from smaller batch ids. A batch that Spark runs again after a restart therefore
recomputes and replaces the same output. The polls in one micro-batch are applied in
time order by the set-based replay, and the forecast runs once on the resulting
master. When every poll lands inside one micro-batch, the result equals the batch
replay over all polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmpflow import schemas
from gmpflow.operators.history import log_tail
from gmpflow.plans import forecast as forecast_plan
from gmpflow.plans.refresh import look_back
from gmpflow.plans.replay import HISTORY_OUT, chosen_payloads, poll_runs, replay
from gmpflow.session import materialize
from gmpflow.sources.payloads import parse_payloads, ts_lit
from gmpflow.sources.tables import conform_columns, path_exists
from gmpflow.streaming.batches import finished_batches, read_batches, stream_parquet, write_batch
from gmpflow.streaming.ingest import new_payloads

LANDED = T.StructType([*schemas.FEED_PAYLOADS.fields, T.StructField("readable", T.BooleanType())])


def state_master(spark: SparkSession, state_dir: str, seed_master: DataFrame, below: int | None = None) -> DataFrame:
    """The latest master written by a batch below ``below`` (all batches when None), else the seed."""
    ids = [b for b in finished_batches(spark, f"{state_dir}/master") if below is None or b < below]
    if not ids:
        return seed_master
    df = spark.read.parquet(f"{state_dir}/master/batch_id={ids[-1]}")
    return conform_columns(df, schemas.MASTER_VERSION)


def state_history(spark: SparkSession, state_dir: str, seed_history: DataFrame, below: int | None = None) -> DataFrame:
    """The seed change log plus the rows appended by batches below ``below``."""
    added = read_batches(spark, f"{state_dir}/history", schemas.GMP_HISTORY, below).select(*HISTORY_OUT)
    return seed_history.select(*HISTORY_OUT).unionByName(added)


def _log_for(spark: SparkSession, state_dir: str, seed_history: DataFrame, batch_id: int, since: str) -> DataFrame:
    """The change log before a batch whose polls look back to ``since``: the last tail if it reaches back that far, else all of it."""
    ids = [b for b in finished_batches(spark, f"{state_dir}/log_tail") if b < batch_id]
    if ids:
        tail = spark.read.parquet(f"{state_dir}/log_tail/batch_id={ids[-1]}")
        if tail.agg(F.max("since") <= ts_lit(since)).first()[0]:
            return tail.select(*HISTORY_OUT)
    return state_history(spark, state_dir, seed_history, below=batch_id)


def _with_fallbacks(spark: SparkSession, state_dir: str, batch_id: int, runs: DataFrame) -> DataFrame:
    """The payloads of a batch and those earlier ones that its polls fall back to."""
    landed = read_batches(spark, f"{state_dir}/payloads", LANDED, below=batch_id + 1)
    new = landed.where(F.col("batch_id") == batch_id)
    chosen = chosen_payloads(landed.where("readable").select("feed", "fetched_at", "payload_id"), runs).select("payload_id").distinct()
    older = materialize(landed.where(F.col("batch_id") < batch_id).select("payload_id", "batch_id").join(chosen, "payload_id"))
    batches = [row["batch_id"] for row in older.select("batch_id").distinct().collect()]
    bodies = landed.where(F.col("batch_id").isin(batches)).join(older.select("payload_id"), "payload_id", "left_semi")
    columns = schemas.FEED_PAYLOADS.fieldNames()
    return new.select(*columns).unionByName(bodies.select(*columns))


def _refresh_batch(state_dir: str, bars: DataFrame, seed_master: DataFrame, seed_history: DataFrame,
                   run_forecast: bool, gap: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_batches(spark, f"{state_dir}/payloads", LANDED, below=batch_id)
        parsed = parse_payloads(new_payloads(batch, earlier)).withColumn("readable", F.col("reason").isNull())
        write_batch(parsed.select(*LANDED.fieldNames()), f"{state_dir}/payloads", batch_id)
        landed = read_batches(spark, f"{state_dir}/payloads", LANDED, below=batch_id + 1)
        runs = materialize(poll_runs(landed.filter(F.col("batch_id") == batch_id), gap))
        first_run, last_run = runs.agg(F.min("run_at"), F.max("run_at")).first()
        if last_run is None:
            return
        master = state_master(spark, state_dir, seed_master, below=batch_id)
        history = _log_for(spark, state_dir, seed_history, batch_id, look_back(first_run))
        res = replay(_with_fallbacks(spark, state_dir, batch_id, runs), runs, bars, master, history)
        write_batch(res["appended"], f"{state_dir}/history", batch_id)
        write_batch(res["master"], f"{state_dir}/master", batch_id)
        added = read_batches(spark, f"{state_dir}/history", schemas.GMP_HISTORY, below=batch_id + 1).where(F.col("batch_id") == batch_id)
        tail = log_tail(history.select(*HISTORY_OUT).unionByName(added.select(*HISTORY_OUT)), look_back(last_run))
        write_batch(tail.withColumn("since", ts_lit(look_back(last_run))), f"{state_dir}/log_tail", batch_id)
        if run_forecast:
            new_master = state_master(spark, state_dir, seed_master, below=batch_id + 1)
            forecast_plan.forecast(spark, new_master, last_run, f"{state_dir}/forecast")

    return handle


def start_refresh_stream(spark: SparkSession, landing_path: str, state_dir: str, bars: DataFrame,
                         seed_master: DataFrame, seed_history: DataFrame, max_files_per_trigger: int | None = None,
                         available_now: bool = True, run_forecast: bool = True, gap: str = "30 minutes",
                         processing_time: str | None = None):
    """Start the streaming refresh over the payload files landing at ``landing_path``."""
    stream = stream_parquet(spark, landing_path, schemas.FEED_PAYLOADS, max_files_per_trigger)
    handler = _refresh_batch(state_dir, bars, seed_master, seed_history, run_forecast, gap)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_state(spark: SparkSession, state_dir: str, seed_master: DataFrame, seed_history: DataFrame) -> dict:
    """The current master, change log and (when a forecast ran) predictions of a streaming refresh."""
    out = {"master": state_master(spark, state_dir, seed_master),
           "history": state_history(spark, state_dir, seed_history)}
    written = path_exists(spark, f"{state_dir}/forecast/predictions")
    out["predictions"] = forecast_plan.read_predictions(spark, f"{state_dir}/forecast") if written else None
    return out
