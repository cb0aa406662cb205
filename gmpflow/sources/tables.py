"""Scans of the stored tables with declared schemas, selected and cast by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gmpflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns become null.

    Stored files may order columns differently or lack newer ones, so we never rely
    on position.
    """
    present = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(f"`{field.name}`")
            if present[field.name] != field.dataType.simpleString():
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored Parquet table of ``root`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    raw = spark.read.parquet(table_path(root, name))
    return conform_columns(raw, schema)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed payloads, read with their declared schema: a column that the files lack is null."""
    return spark.read.schema(schemas.FEED_PAYLOADS).parquet(table_path(root, "feed_payloads"))


def read_master(spark: SparkSession, root: str) -> DataFrame:
    """The stored master; columns that it lacks stay absent, so that jobs can tell and name them."""
    raw = spark.read.parquet(table_path(root, "ipo_master"))
    stored = T.StructType([field for field in schemas.TABLES["ipo_master"].fields if field.name in raw.columns])
    return conform_columns(raw, stored)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gmp_history")


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_bars")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_catalog")


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """A master kept as one CSV file, with ``seq`` as each record's place in it.

    Columns are found by name in any case and order; those that the file lacks stay absent, but it must
    have names. Quoted cells may hold commas, doubled quotes and line breaks, and keep their outer spaces.
    Such a file can't be split, so one task reads it.
    """
    raw = spark.read.options(header=True, multiLine=True, escape='"', emptyValue="").csv(path)
    found = {c.lower(): c for c in raw.columns}
    if "name" not in found:
        raise ValueError(f"{path} has no column of names")
    stored = T.StructType([field for field in schemas.IPO_MASTER.fields if field.name in found and field.name != "seq"])
    rows = raw.select(*(F.col(f"`{found[field.name]}`").alias(field.name) for field in stored.fields))
    whole = {c: F.col(c).try_cast("double") for c in found if c == "sector_bonus"}  # may be written as 1.0
    return conform_columns(rows.withColumns(whole), stored).withColumn("seq", F.monotonically_increasing_id())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))
