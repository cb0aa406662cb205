"""Streaming jobs equal their batch twins across micro-batch boundaries and restarts."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from gmpflow import schemas
from gmpflow.sources.payloads import feed_records
from gmpflow.streaming import daily_stats


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
          "timestamp_ntz": pa.timestamp("us")}


def _land(spark, folder, rows, schema, name):
    """Write one landing file into ``folder``, as a feed writer would drop it."""
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
    table = pa.Table.from_pylist([dict(zip([n for n, _ in fields], r)) for r in rows], pa.schema(fields))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _payload(pid, feed, minute, body, status=200, landed_delay=1):
    t = dt.datetime(2025, 1, 1, 10, 0) + dt.timedelta(minutes=minute)
    return (pid, 1, feed, t, t + dt.timedelta(minutes=landed_delay), status, body)


def _body(*names):
    return json.dumps({"reportTableData": [{"Name": n, "GMP": "10"} for n in names]})


def _record_key(df):
    return sorted(
        (r.payload_id, r.pos, r.feed, r.fetched_at, tuple(sorted((r.cells or {}).items()))) for r in df.collect()
    )


def test_daily_stats_include_late_rows_and_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    d = dt.datetime(2025, 3, 1, 9, 0)
    nan = float("nan")
    batches = [
        [(1, d, "Acme", 10.0, 1.0, 0.1, 12.0), (2, d + dt.timedelta(hours=1), "Acme", 12.0, 1.0, 0.1, 12.0),
         (3, d, "Beta", None, None, None, nan)],
        [(4, d + dt.timedelta(days=2), "Acme", 20.0, 2.0, 0.1, 12.0),
         (5, d + dt.timedelta(hours=1), "Acme", 11.0, 1.0, 0.1, 12.0),  # same time as id 2, lands later
         (6, d + dt.timedelta(hours=3), "Beta", nan, 1.0, 0.1, 12.0)],
        # Late rows for the first day, days after it.
        [(7, d - dt.timedelta(hours=2), "Acme", 5.0, 1.0, 0.1, 12.0), (8, d + dt.timedelta(hours=2), "Beta", 7.0, 1.0, 0.1, 12.0),
         (9, d + dt.timedelta(hours=2), "Acme ", 9.0, 1.0, 0.1, 12.0)],
    ]
    all_rows = []
    for i, rows in enumerate(batches):
        _land(spark, landing, rows, schemas.GMP_HISTORY, f"part-{i}")
        all_rows += rows
        daily_stats.start_daily_stats(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r.ipo_name, r.day): r for r in daily_stats.read_daily_stats(spark, out).collect()}
    acme = got[("Acme", d.date())]
    assert (acme.observations, acme.min_gmp, acme.max_gmp, acme.last_gmp) == (4, 5.0, 12.0, 11.0)
    assert abs(acme.avg_gmp - 9.5) < 1e-9
    beta = got[("Beta", d.date())]
    assert (beta.observations, beta.min_gmp, beta.max_gmp, beta.avg_gmp) == (3, 7.0, 7.0, 7.0)
    assert beta.last_gmp != beta.last_gmp  # NaN: the last row by time holds NaN
    assert got[("Acme ", d.date())].observations == 1
    static = daily_stats.daily_gmp_stats(spark.createDataFrame(all_rows, schemas.GMP_HISTORY))
    assert len(got) == static.count() == 4
