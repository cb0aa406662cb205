"""Approximate nearest neighbours by a permutation index: vectors as ordered lists of their nearest pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, and how many of the nearest ones represent a vector.
PIVOTS, PREFIX = 256, 64
#: Vectors whose inverted files a task holds, queries it answers at a time, and vectors it reranks for each query.
SHARD, QUERY_BLOCK, RERANKED = 8192, 1024, 600


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of each vector's ``prefix`` nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :prefix]


def footrule_gains(queries: np.ndarray, vectors: np.ndarray, pivots: int) -> np.ndarray:
    """How far each vector's order of pivots is from each query's; higher is nearer.

    With absent pivots placed right after the prefix, Spearman's footrule distance is a constant
    minus twice the sum, over pivots that both have, of the prefix length minus the later of
    their two places. An inverted file for each pivot posts the vectors that have it, with its
    place, so only shared pivots are looked at.
    """
    prefix = vectors.shape[1]
    gains = np.zeros((len(queries), len(vectors)), dtype=np.int32)

    def postings(lists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(lists, axis=None, kind="stable")
        return order // prefix, order % prefix, np.searchsorted(lists.reshape(-1)[order], np.arange(pivots + 1))

    (rows, row_places, row_bounds), (posted, places, bounds) = postings(queries), postings(vectors)
    for pivot in range(pivots):
        asking, found = slice(*row_bounds[pivot : pivot + 2]), slice(*bounds[pivot : pivot + 2])
        if asking.start < asking.stop and found.start < found.stop:
            later = np.maximum(row_places[asking][:, None], places[found][None, :])
            gains[rows[asking][:, None], posted[found][None, :]] += (prefix - later).astype(np.int32)
    return gains


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]


def search_shard(queries: pa.Table, vectors: pa.Table, pivots: np.ndarray, neighbours: int, reranked: int) -> pa.Table:
    """Each query's nearest vectors in one shard: ranked by footrule distance, then by the exact distance.

    Equal vectors are one entry of the index, whose least ids answer for it, so a vector that is
    repeated many times doesn't push others out.
    """
    out: list[tuple[int, int, float]] = []
    if queries.num_rows and vectors.num_rows:
        query_ids, asked = _matrix(queries)
        ids, held = _matrix(vectors)
        entries, entry_of = np.unique(held, axis=0, return_inverse=True)
        order = np.argsort(entry_of.reshape(-1), kind="stable")
        bounds = np.searchsorted(entry_of.reshape(-1)[order], np.arange(len(entries) + 1))
        prefix = min(PREFIX, len(pivots))
        gains = footrule_gains(nearest_pivots(asked, pivots, prefix), nearest_pivots(entries, pivots, prefix), len(pivots))
        for query, vector, gain in zip(query_ids.tolist(), asked, gains):
            near = np.argpartition(-gain, reranked)[:reranked] if len(gain) > reranked else np.arange(len(gain))
            distances = np.sqrt(((entries[near] - vector) ** 2).sum(axis=1))
            found: list[tuple[float, int]] = []
            for i in np.argsort(distances, kind="stable").tolist():
                if len(found) >= neighbours and distances[i] > found[neighbours - 1][0]:
                    break
                own = ids[order[bounds[near[i]] : bounds[near[i] + 1]][: neighbours + 1]]
                found = sorted(found + [(float(distances[i]), v) for v in own.tolist() if v != query])
            out += [(query, v, d) for d, v in found[:neighbours]]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", pivots: int = PIVOTS, reranked: int = RERANKED
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest vectors by Euclidean distance, nearest first.

    ``score`` is the exact distance of the original vectors in double precision; ties go to the
    smaller id, and a query never finds its own id. The index is approximate: in each shard, the
    ``reranked`` distinct vectors with the nearest orders of pivots are compared exactly. With no
    more than that, the result is exact. Pivots are a sample of ``pivots`` vectors, chosen by the hashes of their
    ids; every vector is indexed.

    Vectors that are null, zero, or have null or non-finite components take no part, nor do rows without an id or
    vectors of another length than most pivots. Fewer candidates give fewer rows. Repeated ids are found as often as they come,
    and a repeated query is answered once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    held, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    sample = [row.vector for row in held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    lengths = [len(v) for v in sample]
    length = max(sorted(set(lengths)), key=lengths.count, default=0)
    table = np.unique(np.array([v for v in sample if len(v) == length]).reshape(-1, length or 1), axis=0)
    held, asked = (rows.where(F.size("vector") == length) for rows in (held, asked))

    shards, blocks = max(1, -(-held.count() // SHARD)), max(1, -(-asked.count() // QUERY_BLOCK))
    own, every = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = held.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", own(blocks)).withColumn("shard", every(shards))
    found = (
        asked.groupBy("shard", "block")
        .cogroup(held.groupBy("shard", "block"))
        .applyInArrow(lambda q, v: search_shard(q, v, table, neighbours, reranked), "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
