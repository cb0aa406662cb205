"""What runs read of the change log and of earlier payloads is enough. All rows are made up for the tests."""

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gmpflow import schemas
from gmpflow.operators.history import latest_gmp_state, log_tail, name_momentum_state
from gmpflow.plans.refresh import MASTER_OUT
from gmpflow.plans.replay import HISTORY_OUT, poll_runs, replay
from gmpflow.streaming.refresh import read_state, start_refresh_stream
from tests.test_replay import _rows

START = dt.datetime(2025, 1, 1, 10)


def made_up_log(spark, names, days, n):
    draw = random.Random(n)
    rows = [(i, START + dt.timedelta(hours=draw.randrange(24 * days)), draw.choice(names), draw.choice([None, 1.0, 2.0]), 1.0, 0.1, 12.0) for i in range(n)]
    return spark.createDataFrame(rows, schemas.GMP_HISTORY)


def test_a_tail_answers_like_the_whole_log(spark):
    log = made_up_log(spark, ["Acme", "Beta", "Gamma", None], 30, 400)
    tail = log_tail(log_tail(log, START + dt.timedelta(days=9)), START + dt.timedelta(days=20))
    kept = [tuple(r) for r in tail.collect()]
    assert len(kept) == len(set(kept)) < 200 and set(kept) <= {tuple(r) for r in log.collect()}
    assert tail.agg(F.max("id")).first() == log.agg(F.max("id")).first()
    for hours in (0, 7, 100, 1000):
        at = START + dt.timedelta(days=23, hours=hours)
        assert _rows(name_momentum_state(tail, at)) == _rows(name_momentum_state(log, at))
        states = [latest_gmp_state(df.where(F.col("date_time") <= F.lit(at).cast("timestamp_ntz"))).drop("rows") for df in (tail, log)]
        assert _rows(states[0]) == _rows(states[1])


def test_stream_with_failed_feeds_and_a_late_poll_equals_whole_tables(spark, tmp_path):
    good = lambda **cells: json.dumps({"reportTableData": [{"Name": name, **cells} for name in ("Acme Ltd.", "Beta Solar IPO")]})

    def poll(first, day, gmp, sub_status=200):
        at = START + dt.timedelta(days=day)
        bodies = {"premium": good(GMP=gmp, Price="100"), "subscription": good(QIB=str(day), NII="2", RII="3") if sub_status == 200 else None}
        return [(first + i, i, feed, at, at, sub_status if feed == "subscription" else 200, body) for i, (feed, body) in enumerate(bodies.items())]

    batches = [poll(10, 20, "5"), poll(20, 21, "7", sub_status=500), poll(30, 9, "9"), poll(40, 25, "7")]
    seed = made_up_log(spark, ["Acme", "Beta Solar"], 15, 60)
    master = spark.createDataFrame([], schemas.MASTER_VERSION)
    bars = spark.createDataFrame([("NX50", dt.date(2025, 1, d), 100.0 + d) for d in range(1, 28)], "symbol string, bar_date date, close double")
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.timestamp("us"), pa.timestamp("us"), pa.int32(), pa.string()]
    seen, expected, log = [], master, seed.select(*HISTORY_OUT)
    for i, rows in enumerate(batches):
        path = landing / f"poll-{i}.parquet"
        pq.write_table(pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=schemas.FEED_PAYLOADS.fieldNames()), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        seen += rows
        everything = spark.createDataFrame(seen, schemas.FEED_PAYLOADS)
        out = replay(everything, poll_runs(spark.createDataFrame(rows, schemas.FEED_PAYLOADS)), bars, expected, log)
        expected = spark.createDataFrame(out["master"].select(*MASTER_OUT).collect(), schemas.MASTER_VERSION)
        log = spark.createDataFrame(log.collect() + out["appended"].select(*HISTORY_OUT).collect(), log.schema)
    start_refresh_stream(spark, str(landing), state, bars, master, seed, max_files_per_trigger=1, run_forecast=False).awaitTermination()
    found = read_state(spark, state, master, seed)
    assert _rows(found["master"].select(*MASTER_OUT)) == _rows(expected) and expected.count() == 2
    assert _rows(found["history"]) == _rows(log) and log.count() > 60
