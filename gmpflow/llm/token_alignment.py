"""Aligning the tokens of two tokenizers: which tokens overlap, and which pairs the corpus links most often."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.rank_encoding import rank_encoder
from gmpflow.llm.words import grouped, utf8
from gmpflow.session import shared_dir

#: Steps of the merge that one piece takes.
PIECE = 1 << 16
#: Pairs that are sent to the workers at most; the counts of all others are joined.
SENT = 1 << 20


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted arrays so that pieces of ``piece`` merge steps can be merged on their own.

    A binary search on each diagonal of the merge grid finds how many steps go to ``a``. An end that
    stands in both arrays is never parted.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = np.zeros(len(steps), dtype=bool)
        more[open_] = a[middle[open_]] <= b[(steps - middle - 1)[open_]]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    i, j = low, steps - low
    tied = (i > 0) & (j < len(b))
    tied[tied] = a[i[tied] - 1] == b[j[tied]]
    return i, j + tied


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping tokens of two cuts of the same bytes, given by the ends of their tokens.

    Returns the numbers of the linked tokens in ``a`` and in ``b``, and for each token of either
    whether a group ends with it, which is where both have an end. Each piece of the merge is
    worked on alone; a group that is open at its end goes on in the next.
    """
    left, right = [], []
    closes_a, closes_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    i, j = merge_path(a, b, piece)
    for i0, i1, j0, j1 in zip(i[:-1].tolist(), i[1:].tolist(), j[:-1].tolist(), j[1:].tolist()):
        own_a, own_b = a[i0:i1], b[j0:j1]
        beside_a = j0 + np.searchsorted(own_b, own_a)  # the token of b that holds the last byte of each of a
        beside_b = i0 + np.searchsorted(own_a, own_b)
        common = b[np.minimum(beside_a, len(b) - 1)] == own_a
        closes_a[i0:i1] = common
        closes_b[beside_a[common]] = True
        left += [np.arange(i0, i1)[~common], beside_b]
        right += [beside_a[~common], np.arange(j0, j1)]
    return np.concatenate(left), np.concatenate(right), closes_a, closes_b


class PairAligner:
    """Encodes texts with both tokenizers and aligns the results, many texts at a time."""

    def __init__(self, byte_bpe: str, piece_model: str):
        self.a = rank_encoder(byte_bpe)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        size = self.b.get_piece_size()
        self.b_tokens = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(size)
        ]
        self.sizes = [np.array([len(t) for t in tokens], dtype=np.int64) for tokens in (self.a.tokens, self.b_tokens)]
        # ids as they are written inside a group and at its end
        self.written = [b"%d%c" % (i, sign) for count, signs in ((len(self.a.tokens), b",|"), (size, b",;")) for sign in signs for i in range(count)]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both, or None if there is no text or one of them doesn't give back its bytes."""
        plain = text.decode()
        a = self.a.encode(" " + plain, special=False)
        b = self.b.encode(plain) if text else []
        expected = b" " + text
        if not b or b"".join(map(self.b_tokens.__getitem__, b)) != expected or b"".join(map(self.a.tokens.__getitem__, a.tolist())) != expected:
            return None
        return a.astype(np.int64), np.array(b, dtype=np.int64)

    def align(self, texts: list[bytes]) -> Iterator[tuple]:
        """For each text its numbers of tokens, groups and links, the groups as text, its distinct id pairs and how often each is linked."""
        encoded = [self.encode(t) for t in texts]
        found = [e for e in encoded if e]
        if not found:
            yield from ((0, 0, 0, 0, b"", np.empty(0, np.int64), np.empty(0, np.int32)) for _ in texts)
            return
        a, b = (np.concatenate(ids) for ids in zip(*found))
        cuts_a, cuts_b = (np.cumsum([0, *(len(e[side]) for e in found)]) for side in (0, 1))
        left, right, closes_a, closes_b = overlaps(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))

        # a group is written as its ids of a, then those of b, so each token moves by the other side's tokens before it
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        ends_a, ends_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + np.append(0, ends_b)[group_a]] = a + closes_a * len(self.sizes[0])
        written[np.arange(len(b)) + ends_a[group_b]] = b + closes_b * len(self.sizes[1]) + 2 * len(self.sizes[0])

        pairs = len(self.sizes[0]) * len(self.sizes[1])
        owner = np.repeat(np.arange(len(found)), np.diff(cuts_a))[left]
        links = np.sort(owner * pairs + a[left] * len(self.sizes[1]) + b[right])
        first = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
        repeats = np.diff(np.append(first, len(links))).astype(np.int32)
        distinct = links[first]
        bounds = np.searchsorted(distinct, np.arange(len(found) + 1) * pairs)
        distinct %= pairs
        n_links, n_groups = np.bincount(owner, minlength=len(found)), np.diff(np.searchsorted(ends_a, cuts_a, side="right"))
        k = 0
        for e in encoded:
            if not e:
                yield 0, 0, 0, 0, b"", distinct[:0], repeats[:0]
                continue
            codes = written[cuts_a[k] + cuts_b[k] : cuts_a[k + 1] + cuts_b[k + 1]].tolist()
            groups = b"".join(map(self.written.__getitem__, codes))[:-1]
            yield len(e[0]), len(e[1]), n_groups[k], n_links[k], groups, distinct[bounds[k] : bounds[k + 1]], repeats[bounds[k] : bounds[k + 1]]
            k += 1


@lru_cache(maxsize=1)
def pair_aligner(byte_bpe: str, piece_model: str) -> PairAligner:
    """One aligner for each pair of tokenizer files and Python worker."""
    return PairAligner(byte_bpe, piece_model)


def _aligned(batches: Iterator[pa.RecordBatch], byte_bpe: str, piece_model: str, with_groups: bool) -> Iterator[pa.RecordBatch]:
    aligner = pair_aligner(byte_bpe, piece_model)
    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "repeats"] + ["groups"] * with_groups
    for batch in batches:
        done = 0
        for texts in grouped(utf8(batch.column("text"))):
            *counts, groups, pairs, repeats = zip(*aligner.align(texts))
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            arrays = [batch.column(c).slice(done, len(texts)) for c in ("doc_id", "row")]
            arrays += [pa.array(c, pa.int64()) for c in counts]
            arrays.append(pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]))
            arrays += [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values))) for values in (pairs, repeats)]
            if with_groups:
                arrays.append(pa.array([g.decode() for g in groups]))
            yield pa.RecordBatch.from_arrays(arrays, names=names)
            done += len(texts)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text", with_groups: bool = True) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` and, if asked for, ``groups``, for each row.

    A is the byte-level BPE tokenizer in the JSON file ``byte_bpe``, B the ``sentencepiece`` model in ``piece_model``. Both
    read the text with one space in front, and special strings in it as plain text. Tokens that share
    bytes are linked. Places where both have an end part the text into groups, written ``a1,a2|b1;a3|b2,b3``.

    The count of an id pair is the number of rows that hold it linked. ``count_sum`` adds up the counts of a row's links, and
    ``n_best`` says how many of them are a most frequent partner of their A token. Null and empty texts, and
    those whose bytes a tokenizer doesn't give back, have no tokens: zeros and empty strings. Repeated rows count as often as they come.

    Counts cover all texts and stay a table. The most frequent pairs, a bounded number, are sent to all workers. The
    others are joined; none of them is frequent, so no task of the join is crowded.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    schema = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, repeats array<int>" + ", groups string" * with_groups
    folder, counts_folder = shared_dir(spark, "token-links"), shared_dir(spark, "token-pairs")
    rows.mapInArrow(lambda batches: _aligned(batches, byte_bpe, piece_model, with_groups), schema).write.parquet(folder)
    aligned = spark.read.schema(schema).parquet(folder)

    width = pair_aligner(byte_bpe, piece_model).b.get_piece_size()
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted.withColumn("a", F.expr(f"pair div {width}")).write.parquet(counts_folder)
    counts = spark.read.schema("pair long, n long, a long").parquet(counts_folder)
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))

    known, total = (x or 0 for x in counts.agg(F.count("*"), F.sum("n")).first())
    frequent = F.col("n") > (0 if known <= SENT else total // SENT)  # fewer than SENT pairs can have more than that part of all
    common = counts.where(frequent).orderBy("pair").toPandas()
    sent = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    def found(batch: pa.RecordBatch) -> tuple:
        """The row, repeats and place among the common pairs of all pairs in a batch, and which of them are there."""
        names = sent.value[0]
        column = batch.column("pairs")
        pairs, repeats = column.flatten().to_numpy(), batch.column("repeats").flatten().to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(names, pairs), max(0, len(names) - 1))
        return owner, pairs, repeats, at, names[at] == pairs if len(names) else np.zeros(len(pairs), dtype=bool)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, _, repeats, at, hit = found(batch)
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            for total, values in zip(sums, sent.value[1:]):
                if hit.any():
                    np.add.at(total, owner[hit], values[at[hit]].astype(np.int64) * repeats[hit])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "sum", "best"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pairs, repeats, _, hit = found(batch)
            row = batch.column("row").to_numpy()[owner[~hit]]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pairs[~hit]), pa.array(repeats[~hit])], names=["row", "pair", "repeats"])

    kept = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"] + ["groups"] * with_groups
    types = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string" + ", groups string" * with_groups
    scored = aligned.mapInArrow(look_up, types + ", sum long, best long")
    if known > SENT:
        rare = aligned.select("row", "pairs", "repeats").mapInArrow(others, "row long, pair long, repeats int").join(counts.where(~frequent), "pair")
        rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("repeats")).alias("more"), F.sum(F.col("best") * F.col("repeats")).alias("more_best"))
        scored = scored.join(rare, "row", "left")
    else:
        scored = scored.withColumns({"more": F.lit(0), "more_best": F.lit(0)})
    added = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).cast("long")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", added("best", "more_best").alias("n_best"), added("sum", "more").alias("count_sum"), *kept[6:])
