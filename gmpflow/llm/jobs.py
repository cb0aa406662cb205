"""Corpus jobs over a folder of stored tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents``, ``benchmark``, ``pages``, ``embeddings`` and ``labels`` as Parquet. The
folder of tokenizer files is named by the environment variable TOKENIZER_DIR, on every executor alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow.llm import decontamination, domain_scores, html_text, language_id, near_duplicates, pair_index_bpe, permutation_index, token_alignment, token_counts, token_files, warc, window_packing
from gmpflow.session import shared_dir
from gmpflow.sources.tables import table_path

#: The id that ends each document in token files.
END_OF_DOCUMENT = 2
#: The id that ends each document in packed windows.
END_IN_WINDOW = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back: one row for each record."""
    folder = shared_dir(spark, "web-archives")
    warc.write_archives(_table(spark, root, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    records = warc.read_archives(spark, folder, with_payload=False).where("problem is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def quality_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by how much more they are like those labelled as good than like the rest."""
    good = _table(spark, root, "labels").where("quality = 1")
    return domain_scores.cross_entropy_differences(_table(spark, root, "documents"), good)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words those cover."""
    found = decontamination.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return permutation_index.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.extract_main_text(_table(spark, root, "pages"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to flat token files and read back where each stands in them."""
    folder = shared_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, byte_bpe_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder, with_ids=False)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The token counts of all documents, and which are over the limit."""
    return token_counts.count_tokens(_table(spark, root, "documents"), byte_bpe_path())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents with a model that never saw a quarter of them."""
    docs = _table(spark, root, "documents")
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train_language_model(docs.where(~held_out("doc_id")))
    return language_id.identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    return pair_index_bpe.encode_documents(_table(spark, root, "documents"), byte_bpe_path(), with_ids=False, with_decoded=False)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), words=2)


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of a byte-level and a word-piece tokenizer in all documents."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_alignment.align_tokens(_table(spark, root, "documents"), byte_bpe_path(), pieces, with_groups=False)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training windows."""
    return window_packing.pack_documents(_table(spark, root, "documents"), byte_bpe_path(), END_IN_WINDOW, with_ids=False)
