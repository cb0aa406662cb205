"""The set-based replay equals one refresh per poll, and the streaming refresh equals the replay."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gmpflow.plans import refresh as refresh_plan
from gmpflow.plans import replay as replay_plan
from gmpflow.sources import tables as T
from gmpflow.streaming import refresh as stream_refresh
from tests.conftest import data_dir


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(v, float) and v != v else (round(v, 9) if isinstance(v, float) else v)
                         for v in r))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("sf0.001")
    return {"root": root, "payloads": T.read_payloads(spark, root), "bars": T.read_bars(spark, root),
            "master": T.read_master(spark, root), "history": T.read_history(spark, root)}


@pytest.fixture(scope="module")
def replayed(spark, tables):
    runs = replay_plan.poll_runs(tables["payloads"])
    res = replay_plan.replay(tables["payloads"], runs, tables["bars"], tables["master"], tables["history"])
    return {"runs": sorted(r.run_at for r in runs.collect()), "master": _rows(res["master"]),
            "appended": _rows(res["appended"])}


def test_polls_are_sessions_of_fetch_times(replayed):
    runs = replayed["runs"]
    assert len(runs) >= 2
    assert all(b - a > __import__("datetime").timedelta(minutes=30) for a, b in zip(runs, runs[1:]))


def test_replay_equals_one_refresh_per_poll(spark, tables, replayed):
    state = tempfile.mkdtemp(prefix="sequential-")
    appended = []
    out = None
    for run_at in replayed["runs"]:
        out = refresh_plan.refresh_in_state(spark, tables["payloads"], tables["bars"], tables["master"],
                                            tables["history"], run_at, state)
        appended += _rows(out["appended"])
    assert replayed["master"] == _rows(out["master"])
    assert replayed["appended"] == sorted(appended, key=str)


def test_stream_over_one_poll_per_batch_with_restart_equals_replay(spark, tables, replayed):
    root = tempfile.mkdtemp(prefix="refresh-stream-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    os.makedirs(landing)
    pl = tables["payloads"].toPandas()
    bounds = replayed["runs"]
    arrow = pa.schema([("payload_id", pa.int64()), ("report_id", pa.int32()), ("feed", pa.string()),
                       ("fetched_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                       ("http_status", pa.int32()), ("body", pa.string())])
    for i, run_at in enumerate(bounds):
        lo = bounds[i - 1] if i else None
        part = pl[(pl["fetched_at"] <= run_at) & ((pl["fetched_at"] > lo) if lo is not None else True)]
        path = os.path.join(landing, f"poll-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=arrow, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        if i in (1, len(bounds) - 1):
            # Stop and restart the query after some polls: progress comes from its checkpoint.
            q = stream_refresh.start_refresh_stream(spark, landing, state, tables["bars"], tables["master"],
                                                    tables["history"], max_files_per_trigger=1, run_forecast=False)
            q.awaitTermination()
    got = stream_refresh.read_state(spark, state, tables["master"], tables["history"])
    assert _rows(got["master"].select(*refresh_plan.MASTER_OUT)) == replayed["master"]
    base = tables["history"].agg(F.max("id")).first()[0]
    added = got["history"].filter(F.col("id") > base)
    assert _rows(added) == replayed["appended"]
