"""Packing documents into training windows: combinations of lengths whose numbers come from non-negative least squares."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gmpflow.llm.rank_encoding import rank_encoder
from gmpflow.session import shared_dir

#: Steps of the solver. More change the result by less than rounding does.
STEPS = 200


def fillings(window: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to fill ``window``, or a half, quarter, ... of it, with one to three lengths.

    Returns the filled sizes and, for each, its three lengths in ascending order, 0 where there are fewer.
    """
    sizes, lengths = [], []
    size = window
    while size >= 1:
        least = np.arange(size // 3 + 1)
        middles = (size - least) // 2 - least + 1
        low = np.repeat(least, middles)
        middle = low + np.arange(len(low)) - np.repeat(np.cumsum(middles) - middles, middles)
        lengths.append(np.stack([low, middle, size - low - middle]))
        sizes.append(np.full(len(low), size))
        size //= 2
    sizes, lengths = np.concatenate(sizes), np.concatenate(lengths, axis=1)
    shorter = lengths[2] < window  # a document's whole windows are cut off before
    return sizes[shorter], lengths[:, shorter]


def _used(lengths: np.ndarray, repeats: np.ndarray, window: int) -> np.ndarray:
    """How often the repeated combinations use each length."""
    used = sum(np.bincount(row, repeats, window) for row in lengths)
    used[0] = 0
    return used


def solve_repeats(histogram: np.ndarray, lengths: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to repeat each combination so that together they use up the histogram: least squares, none below 0.

    Each step multiplies a combination's number by how far its lengths are still wanted, so
    numbers never turn negative and the squared error never grows.
    """
    wanted = histogram.astype(np.float64)
    repeats = np.full(lengths.shape[1], wanted.sum() / max(1, 3 * lengths.shape[1]))
    goal = wanted[lengths].sum(axis=0)
    for _ in range(steps):
        repeats *= goal / np.maximum(_used(lengths, repeats, len(wanted))[lengths].sum(axis=0), 1e-300)
    return repeats


def whole_repeats(histogram: np.ndarray, lengths: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """The numbers rounded along their running sum, then lowered where they ask for more documents than there are."""
    whole = np.diff(np.floor(np.cumsum(np.append(0, repeats)) + 0.5)).astype(np.int64)
    owner = np.tile(np.arange(len(whole)), 3)
    length = lengths.reshape(-1)
    owner, length = owner[length > 0], length[length > 0]
    order = np.lexsort((owner, length))
    owner, length = owner[order], length[order]
    running = np.cumsum(whole[owner])
    before = np.append(0, running)[np.searchsorted(length, length)]
    excess = np.zeros(len(whole), dtype=np.int64)
    np.maximum.at(excess, owner, running - before - histogram[length])
    return np.maximum(0, whole - excess)


@dataclass
class Places:
    """Where documents stand on one line of all tokens, which is cut into windows.

    First come whole windows of long documents, then combinations from large to small sizes, so none
    crosses the end of a window, then the remaining documents from long to short. These are cut where a
    window ends. What is left at the end of the line is less than a window and is cut into powers of two.

    Everything here has a size that depends on the window only, never on the number of documents.
    """

    window: int
    windows_at: np.ndarray  # by length of the last part: where the whole windows of such documents start
    used: np.ndarray  # by length: documents in combinations
    rest_at: np.ndarray  # by length: where the remaining ones start
    slots: np.ndarray  # by length: the first of its places in combinations
    slot: np.ndarray  # for each length of each combination: first place, position, size and offset
    total: int

    def tails(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Positions of last parts on the line, by their lengths and ranks among equal lengths."""
        place = self.slots[length] + rank
        first, position, size, offset = self.slot[:, np.maximum(0, np.searchsorted(self.slot[0], place, side="right") - 1)]
        combined = position + (place - first) * size + offset
        return np.where(rank < self.used[length], combined, self.rest_at[length] + (rank - self.used[length]) * length)

    def ends(self) -> np.ndarray:
        """Where the sequences after the last whole window end: powers of two from large to small."""
        rest = self.total % self.window
        return self.total - rest + np.cumsum([1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1], dtype=np.int64)


def place_lengths(histogram: np.ndarray, windows: np.ndarray, window: int) -> Places:
    """Choose the combinations for documents given by counts: of last parts by length, and of whole windows by the same length."""
    sizes, lengths = fillings(window)
    possible = ((lengths == 0) | (histogram[lengths] > 0)).all(axis=0)
    sizes, lengths = sizes[possible], lengths[:, possible]
    repeats = whole_repeats(histogram, lengths, solve_repeats(histogram, lengths))
    sizes, lengths, repeats = sizes[repeats > 0], lengths[:, repeats > 0], repeats[repeats > 0]
    windows_at = (np.cumsum(windows) - windows) * window
    start = int(windows.sum()) * window
    position = start + np.cumsum(sizes * repeats) - sizes * repeats
    offsets = np.stack([lengths[2] + lengths[1], lengths[2], np.zeros_like(lengths[2])])  # the longest comes first
    length, owner = lengths.reshape(-1), np.tile(np.arange(len(repeats)), 3)
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    number = repeats[owner[order]]
    slot = np.stack([np.cumsum(number) - number, position[owner[order]], sizes[owner[order]], offsets.reshape(-1)[order]])
    used = _used(lengths, repeats, window).astype(np.int64)
    rest = (histogram - used) * np.arange(window)
    rest_start = start + int((sizes * repeats).sum())
    rest_at = rest_start + rest.sum() - np.cumsum(rest)  # longer ones come first
    return Places(window, windows_at, used, rest_at, np.cumsum(used) - used, slot if slot.size else np.zeros((4, 1), np.int64), rest_start + int(rest.sum()))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, window: int, kind: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    encoder = rank_encoder(tokenizer)
    seen, cut = np.zeros(window, dtype=np.int64), np.zeros(window, dtype=np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            columns: list[list] = [[], [], [], [], []]
            for text in rows.column("text").to_pylist():
                ids = np.append(encoder.encode(text or ""), end_id).astype(kind)
                tail = len(ids) % window
                for column, value in zip(columns, (ids.tobytes(), len(ids), tail, seen[tail], cut[tail])):
                    column.append(value)
                seen[tail] += 1
                cut[tail] += len(ids) // window
            arrays = [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([part] * len(rows), pa.int64()), *arrays], names=["doc_id", "part", "ids", "doc_tokens", "tail", "rank", "windows"])


def _pieces(batches: Iterator[pa.RecordBatch], places: Places, kind: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    window, ends = places.window, places.ends()
    last = places.total - places.total % window
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            rows = batch.slice(at, 1024)
            tail, rank, cut, sizes = (rows.column(c).to_numpy() for c in ("tail", "rank", "windows", "doc_tokens"))
            positions = places.tails(tail, rank).tolist()
            whole = (places.windows_at[tail] + cut * window).tolist()
            out: list[tuple] = []
            for row, (ids, size, position, first) in enumerate(zip(rows.column("ids").to_pylist(), sizes.tolist(), positions, whole)):
                ids = np.frombuffer(ids, dtype=kind).astype("<u4")
                start, cut_off = 0, size - size % window
                while start < size:
                    place = first + start if start < cut_off else position + start - cut_off
                    if place < last:
                        sequence, offset = divmod(place, window)
                        length = min(size - start, window - offset)
                    else:
                        k = int(np.searchsorted(ends, place, side="right"))
                        sequence, offset = last // window + k, place - int(ends[k - 1] if k else last)
                        length = min(size - start, int(ends[k]) - place)
                    piece = ids[start : start + length]
                    out.append((row, start, length, zlib.crc32(piece.tobytes()), size, sequence, offset, piece.astype(np.int32) if with_ids else None))
                    start += length
            owner, *columns, pieces = zip(*out)
            arrays = [rows.column("doc_id").take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in columns)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                arrays, names = [*arrays, pa.array(pieces, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True
) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked for, ``ids``, for each piece of a document.

    Every text is encoded with the byte-level BPE tokenizer in the JSON file ``tokenizer`` and ends with
    ``end_id``. Its tokens are laid into sequences of ``window`` tokens, a power of two, without any padding. Whole windows
    are cut off long documents. Most of the rest is laid whole into combinations of up to three lengths that
    fill a window, or a half, quarter, ... of one; their numbers solve a non-negative least-squares problem on
    the histogram of lengths. Documents that these leave over fill windows from long to short and are cut where
    one ends. Only the end of all tokens, less than a window, goes to shorter sequences, whose lengths are powers of two.

    ``start`` counts the document's tokens before the piece and ``offset`` those before it in its sequence. Null texts
    count as empty and have the one token ``end_id``. Each row is packed on its own, with repeated ids or none. No rows
    give no pieces.

    The driver sees counts for ``window`` lengths only. A document finds its place from its rank among those of
    its length, which comes from counts by length and partition, so no task sees more than its own documents.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    spark = docs.sparkSession
    kind = "<u2" if max(len(rank_encoder(tokenizer).tokens) - 1, end_id) < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder, starts_folder = shared_dir(spark, "packed-ids"), shared_dir(spark, "packed-ranks")
    schema = "doc_id long, part long, ids binary, doc_tokens long, tail long, rank long, windows long"
    rows.mapInArrow(lambda batches: _encoded(batches, tokenizer, end_id, window, kind), schema).write.parquet(folder)
    encoded = spark.read.schema(schema).parquet(folder)

    counts = encoded.groupBy("part", "tail").agg(F.count("*").alias("n"), F.sum(F.expr(f"doc_tokens div {window}")).alias("cut"))
    before = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (("n", "rank_before"), ("cut", "windows_before"))]
    counts.select("part", "tail", "n", "cut", *earlier).write.parquet(starts_folder)
    counts = spark.read.parquet(starts_folder)

    histogram, windows = np.zeros(window, dtype=np.int64), np.zeros(window, dtype=np.int64)
    for row in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.sum("cut").alias("cut")).collect():  # at most a row for each length
        histogram[row["tail"]], windows[row["tail"]] = row["n"], row["cut"]
    histogram[0] = 0
    places = spark.sparkContext.broadcast(place_lengths(histogram, windows, window))

    ranked = encoded.join(counts.drop("n", "cut"), ["part", "tail"]).select(
        "doc_id", "ids", "doc_tokens", "tail", (F.col("rank") + F.col("rank_before")).alias("rank"), (F.col("windows") + F.col("windows_before")).alias("windows")
    )
    out = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + (", ids array<int>" if with_ids else "")
    return ranked.mapInArrow(lambda batches: _pieces(batches, places.value, kind, with_ids), out)
