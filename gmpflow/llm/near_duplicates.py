"""Groups of near-duplicate documents: similarity sketches, banding, then a check of whole shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.sketches import band_keys, similarity_sketches
from gmpflow.llm.words import grouped, shingle_sets, utf8
from gmpflow.operators.components import connected_components
from gmpflow.session import shared_dir

#: 44 bands of 7 entries: two sets at a similarity of 0.8 miss each other with a chance of 1 in 31,000.
BANDS, BAND_ROWS = 44, 7
#: Shingles that one comparing task holds from each of its two blocks.
BLOCK_SHINGLES = 2_000_000


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in grouped(utf8(batch.column("text"))):
            sets = shingle_sets(texts, words)
            keys = band_keys(similarity_sketches(sets, BANDS * BAND_ROWS), BAND_ROWS)
            filled = np.array([len(s) > 0 for s in sets])
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].reshape(-1), pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )
            done += len(sets)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in grouped(utf8(batch.column("text"))):
            sets = shingle_sets(texts, words)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).astype(np.int64), pa.int64())
            kept = batch.slice(done, len(sets)).select(["doc_id", "cluster", "blocks"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "cluster", "blocks", "shingles"])
            done += len(sets)


def similar_pairs(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set's number with the earlier sets whose Jaccard similarity is at least ``similarity`` percent.

    Counts common elements over an index from each element to the sets that hold it.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_code = owners[np.argsort(codes, kind="stable")]
    first = np.concatenate([[0], np.cumsum(holders)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for k in range(1, len(sets)):
        own = codes[bounds[k] : bounds[k + 1]]
        counts = holders[own]
        own, counts = own[counts > 1], counts[counts > 1]
        if not len(own):
            continue
        places = np.repeat(first[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(by_code[places], minlength=len(sets))[:k]
        found = np.flatnonzero(100 * common >= similarity * (sizes[k] + sizes[:k] - common))
        if len(found):
            yield k, found


def _links(table: pa.Table, similarity: int) -> pa.Table:
    """A spanning forest of the links in one cluster, or between two blocks of a large one."""
    table = table.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids, blocks = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
    column = table.column("shingles").combine_chunks()
    flat, bounds = column.values.to_numpy(), column.offsets.to_numpy()
    sets = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    across = blocks[0] != blocks[-1]
    links = []
    for k, found in similar_pairs(sets, similarity):
        for other in found[blocks[found] != blocks[k]] if across else found:
            a, b = root(k), root(int(other))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((ids[k], ids[other]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` lower-cased (A-Z) words parted
    by white space; with fewer words, the whole sequence is its one element. Documents
    whose sets have a Jaccard similarity of at least ``similarity`` percent are linked.
    ``component_id`` is the least id that links lead to, and ``kept`` tells whether that
    is the document itself.

    Equal sets are one node from the start, so copies cost nothing further. Sketches of
    the others are cut into bands; documents that share a band form clusters, and inside
    a cluster every pair is checked on the whole sets. A large cluster is dealt out in
    blocks, one task for each two of them, and tasks return spanning links, never pairs.

    Null, empty and white-space texts have an empty set and are linked with nothing. Each
    row of a repeated id counts with its own text. A row without an id only joins the
    group of an equal set, and is kept if no such set has an id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder = shared_dir(spark, "sketches")
    rows.mapInArrow(
        lambda batches: _sketch(batches, words), "doc_id long, n_shingles long, set_key binary, bands array<long>"
    ).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    nodes = sketches.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n")
    )
    nodes_folder = shared_dir(spark, "sketch-nodes")
    nodes.write.parquet(nodes_folder)
    nodes = spark.read.parquet(nodes_folder)

    # dealt out once for the groups and the join; a row is two integers, and each band of a large group has another key
    banded = nodes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc_id")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    near = banded.join(shared.select("band", "hub"), "band").select("doc_id", "hub").distinct()
    clusters = connected_components(near, "doc_id", "hub").withColumnRenamed("node", "doc_id")
    sized = clusters.join(nodes.select(F.col("first_id").alias("doc_id"), "n"), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    clusters = clusters.join(blocks, "component").select("doc_id", F.col("component").alias("cluster"), "blocks")

    compared = (
        rows.join(clusters, "doc_id")
        .mapInArrow(lambda batches: _sets(batches, words), "doc_id long, cluster long, blocks int, shingles array<long>")
        .where(F.size("shingles") > 0)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    links = compared.groupBy("cluster", "low", "high").applyInArrow(lambda t: _links(t, similarity), "a long, b long")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "first_id")

    least = nodes.select("set_key", "first_id").join(components, "first_id", "left")
    least = least.select("set_key", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(least, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
