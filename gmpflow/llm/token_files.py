"""Flat files of token ids for training, with 64-bit document offsets.

A folder holds numbered shards. ``tokens-N.u2`` is nothing but unsigned 16-bit integers,
little-endian; for a vocabulary of more than 65,536 tokens it is ``tokens-N.u4``, with 32 bits.
``documents-N.idx`` has one entry for each document: its id and where it ends in the shard. Shard by shard, documents are in ascending order of their ids, so
the place of a shard's first token is the sum of the sizes of the shards before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow.llm.library_encoding import library_encoder
from gmpflow.llm.pieces import token_bytes
from gmpflow.llm.shared_files import list_files, make_folder, mapped_array, new_file
from gmpflow.llm.words import grouped, utf8

WIDTHS = (np.dtype("<u2"), np.dtype("<u4"))
#: ``has_id`` is 0 for a document without an id.
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("end", "<i8")])

#: Bytes of text that are encoded together.
BLOCK = 8 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> int:
    """Encode every text, add ``end_id`` to each, write the shards to ``folder`` and return their number.

    Ids are those of the ``tokenizers`` library without added special tokens; ``tokenizer`` is
    the JSON file of a byte-level BPE tokenizer at a path that every executor has. Null and empty
    texts are written as the end id alone. Documents without an id come first; equal ids are
    ordered by their texts' hashes, and repeated rows are written as often as they come.
    """
    make_folder(folder)
    width = WIDTHS[max(len(token_bytes(tokenizer)) - 1, end_id) > np.iinfo(WIDTHS[0]).max]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = library_encoder(tokenizer), TaskContext.get().partitionId()
        first = next(batches, None)
        if first is None:
            return
        end, entries = 0, []
        with new_file(folder, f"tokens-{shard:08d}.{width.str[1:]}") as file:
            while first is not None:
                done = 0
                for raw in grouped(utf8(first.column("text")), BLOCK):
                    ids = first.column("doc_id").slice(done, len(raw))
                    encoded, bounds = encoder.encode(raw)
                    part = np.zeros(len(raw), dtype=ENTRY)
                    part["doc_id"], part["has_id"] = ids.fill_null(0), ids.is_valid()
                    part["end"] = end + bounds[1:] + np.arange(1, len(bounds))
                    end = int(part["end"][-1])
                    file.write(np.insert(encoded.astype(width), bounds[1:], end_id).tobytes())
                    entries.append(part)
                    done += len(raw)
                first = next(batches, None)
        with new_file(folder, f"documents-{shard:08d}.idx") as file:
            file.write(np.concatenate(entries).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([end], pa.int64())], names=["n_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn("order", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")
    return len(ordered.select("doc_id", "text").mapInArrow(run, "n_tokens long").collect())


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``, for each document in the shards.

    ``start`` counts all ids before the document's own, over all shards. The checksum covers its
    ids as little-endian unsigned 32-bit integers. A folder without shards gives no rows.
    """
    found = [(name, size // width.itemsize) for width in WIDTHS for name, size in list_files(folder, "." + width.str[1:])]
    bases = np.cumsum([0, *(size for _, size in found)]).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist()):
                tokens = mapped_array(folder, shard, "<" + shard[-2:])
                entries = mapped_array(folder, f"documents-{shard[7:-3]}.idx", ENTRY)
                for i in range(0, len(entries), 1000):
                    part = entries[i : i + 1000]
                    ends = part["end"].tolist()
                    starts = [int(entries["end"][i - 1]) if i else 0, *ends[:-1]]
                    own = [tokens[a:b].astype("<u4") for a, b in zip(starts, ends)]
                    columns = [
                        pa.array(part["doc_id"], pa.int64(), mask=part["has_id"] == 0),
                        pa.array([base + a for a in starts], pa.int64()),
                        pa.array(map(len, own), pa.int64()),
                        pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns + ([pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64()))] if with_ids else []), names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + (["ids"] if with_ids else [])
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    shards = spark.createDataFrame([(name, base) for (name, _), base in zip(found, bases)], "shard string, base long")
    return shards.repartition(max(1, len(found))).mapInArrow(run, schema)
