"""Streaming per-name daily GMP statistics over the change log, late rows included.

The aggregate keeps one state row per (name, day) in Spark's state store and emits,
per micro-batch, only the keys that changed (update mode). Those updates go to the
batch's own folder; the current result is each key's update from the latest batch.
No watermark is set by default, so a row that lands days late still updates its
day; ``lateness`` bounds the state (and drops rows later than that) where that
trade is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmpflow import schemas
from gmpflow.streaming.batches import read_batches, stream_parquet, write_batch

STATS = T.StructType(
    [
        T.StructField("ipo_name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("observations", T.LongType()),
        T.StructField("min_gmp", T.DoubleType()),
        T.StructField("max_gmp", T.DoubleType()),
        T.StructField("avg_gmp", T.DoubleType()),
        T.StructField("last_gmp", T.DoubleType()),
    ]
)


def history_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, schemas.GMP_HISTORY, max_files_per_trigger)


def daily_gmp_stats(history: DataFrame) -> DataFrame:
    """Per (ipo_name, day): row count, min/max/avg of non-null non-NaN GMP, and the last GMP.

    The last GMP is that of the row with the greatest date_time, ties to the greatest
    id. Works on a static or a streaming DataFrame.
    """
    g = F.when(~F.isnan("gmp"), F.col("gmp"))
    return history.groupBy("ipo_name", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(g).alias("min_gmp"),
        F.max(g).alias("max_gmp"),
        F.avg(g).alias("avg_gmp"),
        F.max_by("gmp", F.struct("date_time", "id")).alias("last_gmp"),
    )


def start_daily_stats(spark: SparkSession, history_path: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      lateness: str | None = None, processing_time: str | None = None):
    """Start the statistics query; returns the ``StreamingQuery``."""
    stream = history_stream(spark, history_path, max_files_per_trigger)
    if lateness:
        stream = stream.withWatermark("date_time", lateness)
    stats = daily_gmp_stats(stream)

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates.select(*STATS.fieldNames()), f"{out_dir}/updates", batch_id)

    writer = (
        stats.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current statistics: for each (name, day), its update from the latest micro-batch."""
    ups = read_batches(spark, f"{out_dir}/updates", STATS)
    cols = [c for c in STATS.fieldNames() if c not in ("ipo_name", "day")]
    latest = ups.groupBy("ipo_name", "day").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("s"))
    return latest.select("ipo_name", "day", *[F.col(f"s.{c}").alias(c) for c in cols])
