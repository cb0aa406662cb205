"""From raw documents to token ids: language, near-duplicates, benchmark passages, encoding.

Each stage takes the documents that the one before it kept and works on all of them. Its result
is written as Parquet and read again, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow.llm import decontamination, jobs, language_id, near_duplicates, pair_index_bpe
from gmpflow.session import shared_dir
from gmpflow.sources.tables import table_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from Parquet files, with a unique number for each row, and the name of that column.

    Ids may be missing or stand on several texts, so stages decide by these numbers. They hold the file's place among
    all files and the row's place in its file, so every read finds the same ones.
    """
    row, file, place = (_unused(docs, name) for name in ("_row", "_file", "_place"))
    stored = docs.metadataColumn("_metadata")
    placed = docs.select("*", stored["file_path"].alias(file), stored["row_index"].alias(place))
    files = sorted(found[file] for found in placed.select(file).distinct().collect())
    places = spark.createDataFrame([(name, i << 40) for i, name in enumerate(files)], f"{file} string, {row} long")
    return placed.join(F.broadcast(places), file).withColumn(row, F.col(row) + F.col(place)).drop(file, place), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers an operator gave back as ``doc_id`` in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Keep documents in a language that the classifier names; those without any letter go.

    The classifier learns from ``labelled``, or else from the documents that have a ``lang``. If there
    are none, as in a raw crawl, no language can be named, and all documents with a letter stay.
    """
    if labelled is None and "lang" in docs.columns:
        labelled = docs
    model = language_id.train_language_model(labelled) if labelled is not None else None
    if model is None or not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, row = _numbered(spark, docs)
    found = language_id.identify_languages(docs, model, id_column=row)
    return _without(docs, row, found.where(F.col("lang_pred") == language_id.UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id, and one of rows that repeat an id and text."""
    docs, row = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(docs, id_column=row).withColumnRenamed("doc_id", row)
    blank = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text"))  # texts without words are in no group
    found = groups.join(docs.select(row, "doc_id", blank.alias("blank")), row)
    grouped = F.col("n_shingles") > 0
    same = [F.when(grouped, F.col("component_id")).alias("component"), F.when(~grouped, F.col("doc_id")).alias("id"), F.col("blank")]
    first = found.groupBy(*same).agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias(row))
    return docs.join(first.select(row), row, "left_semi").drop(row)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    docs, row = _numbered(spark, docs)
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), id_column=row)
    return _without(docs, row, found.where("n_hit > 0"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    return pair_index_bpe.encode_documents(docs, jobs.byte_bpe_path(), with_decoded=False)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before it wrote.

    ``labelled`` holds texts of known language (``doc_id, text, lang``) for documents that have no ``lang`` of their own.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = shared_dir(spark, name.lower().replace(" ", "-"))
        options = {"labelled": labelled} if stage is known_language else {}
        stage(spark, docs, sf_dir, **options).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
