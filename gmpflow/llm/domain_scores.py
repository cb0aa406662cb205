"""Cross-entropy difference: how much better a target model predicts a text than a background model."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.words import LOWER, NOT_SPACE, grouped, mix, utf8, word_hashes, word_spans
from gmpflow.session import shared_dir

#: Words that a task holds before it gives their counts on, and those that a group of the exchange holds, about.
HELD, GROUP = 1_000_000, 2_000_000
#: Texts and bytes of a block that is packed at a time. Three flags and the text's place make a number of 16 bits.
BLOCK_TEXTS, BLOCK_BYTES = 1 << 13, 4 << 20
#: Target ids that are sent to all workers. If there are more, the texts are shuffled to them, once for each pass.
SENT_IDS = 4_000_000
_COUNTS = "ngram long, pair boolean, background long, target long"


class Block(NamedTuple):
    """The words of some texts in order, as hashes."""

    words: np.ndarray
    pairs: np.ndarray  # each word with the one before it; 0 for a text's first word
    owners: np.ndarray  # the place of each word's text
    sizes: np.ndarray  # the number of words of each text
    in_target: np.ndarray  # for each word
    ids: pa.Array


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_TEXTS):
            part, done = batch.slice(at, BLOCK_TEXTS), 0
            marks = part.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for texts in grouped(utf8(part.column("text")), BLOCK_BYTES):
                joined = np.frombuffer(b" ".join(texts).translate(LOWER), dtype=np.uint8)
                starts, ends = word_spans(joined, NOT_SPACE)
                words = word_hashes(joined, starts, ends)
                sizes = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))
                owners = np.repeat(np.arange(len(texts)), sizes)
                pairs = np.zeros(len(words), dtype=np.uint64)
                pairs[1:] = np.where(owners[1:] == owners[:-1], mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) | np.uint64(1), np.uint64(0))
                yield Block(words.view(np.int64), pairs.view(np.int64), owners, sizes, marks[done + owners], part.column("doc_id").slice(done, len(texts)))
                done += len(texts)


def _sums(ngrams: np.ndarray, in_target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams, where each one given stands among them, and their counts in the background and the target."""
    found, at = np.unique(ngrams, return_inverse=True)
    target = np.bincount(at, weights=in_target, minlength=len(found))
    return found, at, np.array([np.bincount(at, minlength=len(found)) - target, target])


def _counts(found: np.ndarray, counts: np.ndarray, pair: bool) -> pa.RecordBatch:
    columns = [pa.array(found), pa.array(np.full(len(found), pair)), *(pa.array(c.astype(np.int64)) for c in counts)]
    return pa.RecordBatch.from_arrays(columns, names=["ngram", "pair", "background", "target"])


class Models(NamedTuple):
    """What both models share: totals, and the counts of common words and pairs (sorted by hash, background before target)."""

    totals: np.ndarray
    vocabulary: int
    strength: float
    backoff: float
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return ((self.totals + 1) / (self.totals.sum() + 2))[:, None]

    def numerators(self, word_counts: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        """Bits of the part of each word's probability that depends on the word."""
        prior = self.strength * self.shares
        alone = (word_counts + prior) / (self.totals[:, None] + prior * self.vocabulary)
        return -np.log2(pair_counts + self.backoff * self.shares * alone)

    def contexts(self, word_counts: np.ndarray) -> np.ndarray:
        """Bits of the part that depends on the word before; of no word, for counts of 0."""
        return np.log2(word_counts + self.backoff * self.shares)


def _known(names: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams are among the sorted names, and where."""
    at = np.minimum(np.searchsorted(names, ngrams), max(0, len(names) - 1))
    return (names[at] == ngrams if len(names) else np.zeros(len(ngrams), dtype=bool)), at


def _short(pairs: np.ndarray) -> bytes:
    """The lower 48 bits of each hash, enough to tell the pairs of one group apart."""
    return pairs.astype("<i8").view("<u2").reshape(-1, 4)[:, :3].tobytes()


def _long(data: bytes) -> np.ndarray:
    pairs = np.zeros((len(data) // 6, 4), dtype="<u2")
    pairs[:, :3] = np.frombuffer(data, dtype="<u2").reshape(-1, 3)
    return pairs.reshape(-1).view("<i8")


def _score_group(models: Models, table: pa.Table) -> pa.Table:
    """The bits of each text for the words in one group, which holds all occurrences of its rare words and pairs."""
    heads = table.filter(table["ids"].is_valid()).select(_SCORED)
    packs = table.filter(table["ids"].is_null())
    if not packs.num_rows:
        return heads
    words, codes = (np.concatenate([np.frombuffer(x, dtype=kind) for x in packs[c].to_pylist()]) for c, kind in (("words", np.int64), ("codes", np.uint16)))
    pairs = _long(b"".join(packs["pairs"].to_pylist()))
    blocks, block = np.unique(packs["block"].to_numpy(), return_inverse=True)
    block = np.repeat(block, [len(x) // 2 for x in packs["codes"].to_pylist()])
    in_target, last = (codes & 1) > 0, (codes & 2) > 0
    found, at, word_counts = _sums(words, in_target)
    common, place = _known(models.words, found)
    word_counts[:, common] = models.word_counts[:, place[common]]  # only some of a common word's occurrences are here
    _, pair_at, pair_counts = _sums(pairs, in_target)
    bits = models.numerators(word_counts[:, at], pair_counts[:, pair_at] * (pairs != 0))
    bits += np.where(common[at] | last, 0, models.contexts(word_counts)[:, at])
    texts, at = np.unique(block * BLOCK_TEXTS + (codes >> 2), return_inverse=True)
    theirs, ours = (np.bincount(at, weights=b) for b in bits)
    edges, rows = np.searchsorted(texts, np.arange(len(blocks) + 1) * BLOCK_TEXTS), []
    for number, a, b in zip(blocks.tolist(), edges[:-1], edges[1:]):
        places = (texts[a:b] % BLOCK_TEXTS).astype(np.uint16)
        rows.append((number, places.tobytes(), *(side[a:b].astype(np.float32).tobytes() for side in (ours, theirs)), None, None))
    return pa.concat_tables([heads, pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), heads.schema.types)], schema=heads.schema)])


_SCORED = ["block", "places", "ours", "theirs", "ids", "sizes"]


def _add_up(table: pa.Table) -> pa.Table:
    """The losses of all texts of one block."""
    head = table.filter(table["ids"].is_valid()).to_pylist()[0]
    sizes = np.array(head["sizes"], dtype=np.int64)
    sums = np.zeros((2, len(sizes)))
    for row in table.to_pylist():
        places = np.frombuffer(row["places"], dtype=np.uint16)
        for total, name in zip(sums, ("ours", "theirs")):
            total[places] += np.frombuffer(row[name], dtype=np.float32)
    losses = [pa.array(total / np.maximum(1, sizes), mask=sizes == 0) for total in sums]
    return pa.table([pa.array(head["ids"], pa.int64()), pa.array(sizes), *losses], names=["doc_id", "n_tokens", "target_loss", "background_loss"])


def cross_entropy_differences(
    docs: DataFrame, target_ids: DataFrame, strength: float = 20.0, backoff: float = 2000.0, common: float = 1e-5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` for every row of ``docs``.

    Two models predict each word (lower-cased A-Z, parted by white space) from the one before it. The target model
    counts the words and pairs of the texts whose ids are in ``target_ids``, the background model those of all other
    texts; both count all of them, over one vocabulary. A pair's count is mixed with ``backoff`` observations that
    follow the single words, and each word's with ``strength`` observations; both are dealt to the models by
    their sizes, so rare words and pairs tell little. A text's first word is predicted from the single words.

    Losses are bits for each word, and ``score`` is the target's less the background's: the lower, the more a text
    is like the target. Null and empty texts have no words, and null losses. A row without an id
    belongs to the background. Repeated rows count as often as they come.

    All occurrences of a rare word or pair meet in one group, packed with the places of their texts. Those that make up more than
    the part ``common`` of all would crowd it, so their counts, at most ``2 / common``, go to the workers instead.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    targets = target_ids.select(F.col(id_column).cast("long").alias("doc_id")).dropna().distinct().withColumn("target", F.lit(True))
    marked = rows.join(F.broadcast(targets) if targets.count() <= SENT_IDS else targets.hint("merge"), "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all words, and of the pairs that are common in the part of the texts that is held."""

        def summed() -> Iterator[pa.RecordBatch]:
            words, pairs, in_target = (np.concatenate(column) for column in zip(*held))
            found, _, counts = _sums(words, in_target)
            yield _counts(found, counts, False)
            found, _, counts = _sums(pairs[pairs != 0], in_target[pairs != 0])
            often = counts.sum(axis=0) > common * len(words)
            yield _counts(found[often], counts[:, often], True)

        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for block in _blocks(batches):
            held.append((block.words, block.pairs, block.in_target))
            if sum(len(h[0]) for h in held) >= HELD:
                yield from summed()
                held = []
        if held:
            yield from summed()

    folder = shared_dir(spark, "word-counts")
    marked.mapInArrow(count, _COUNTS).groupBy("ngram", "pair").agg(F.sum("background").alias("background"), F.sum("target").alias("target")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    vocabulary, *totals = (x or 0 for x in counts.where("not pair").agg(F.count("*"), F.sum("background"), F.sum("target")).first())
    often = counts.where(F.col("background") + F.col("target") > common * sum(totals)).orderBy("ngram").toPandas()
    # a pair that is twice as common is common in some part, and counted there often enough to be among these
    words, pairs = often[~often["pair"].astype(bool)], often[often["pair"].astype(bool)]["ngram"].to_numpy(dtype=np.int64)
    pairs_sent = spark.sparkContext.broadcast(pairs)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pairs_sent.value
        sums = np.zeros((2, len(names)))
        for block in _blocks(batches):
            known, at = _known(names, block.pairs)
            for i, side in enumerate((known & ~block.in_target, known & block.in_target)):
                sums[i] += np.bincount(at[side], minlength=len(names))
        yield _counts(names, sums, True)

    exact = marked.mapInArrow(count_pairs, _COUNTS).groupBy("ngram").agg(F.sum("background").alias("background"), F.sum("target").alias("target")).orderBy("ngram").toPandas()
    table = lambda found: (found["ngram"].to_numpy(dtype=np.int64), found[["background", "target"]].to_numpy(dtype=float).T)
    sent = spark.sparkContext.broadcast(Models(np.array(totals, dtype=float), max(1, vocabulary), strength, backoff, *table(words), *table(exact)))
    groups = max(1, -(-sum(totals) // GROUP))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block a row with its texts and the bits of their common words and pairs, and one for each group with the rest."""
        models, number = sent.value, TaskContext.get().partitionId() << 32
        for block in _blocks(batches):
            first, last = block.pairs == 0, np.append(block.pairs[1:] == 0, True)[: len(block.words)]
            word_known, word_at = _known(models.words, block.words)
            pair_known, pair_at = _known(models.pairs, block.pairs)
            done = word_known & (pair_known | first)
            pair_counts = np.zeros((2, int(done.sum())))
            pair_counts[:, pair_known[done]] = models.pair_counts[:, pair_at[done & pair_known]]
            bits = np.zeros((2, len(block.words)))
            bits[:, done] = models.numerators(models.word_counts[:, word_at[done]], pair_counts)
            bits[:, word_known & ~last] += models.contexts(models.word_counts)[:, word_at[word_known & ~last]]
            bits[:, first] += models.contexts(np.zeros((2, 1)))
            theirs, ours = (np.bincount(block.owners, weights=b, minlength=len(block.sizes)).astype(np.float32).tobytes() for b in bits)
            places = np.arange(len(block.sizes), dtype=np.uint16).tobytes()
            out = [(number % groups, number, None, None, None, places, ours, theirs, block.ids.to_pylist(), block.sizes.tolist())]

            rest = np.flatnonzero(~done)
            key = np.where(word_known, block.pairs, block.words)[rest]
            group = (mix(key.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((block.words[rest], group))  # equal words side by side take little room once compressed
            group, rest = group[order], rest[order]
            codes = (block.owners[rest] << 2 | last[rest] << 1 | block.in_target[rest]).astype(np.uint16)
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(rest) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = rest[a:b]
                out.append((int(group[a]), number, block.words[own].tobytes(), _short(block.pairs[own]), codes[a:b].tobytes(), None, None, None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=names)
            number += 1

    schema = "group long, block long, words binary, pairs binary, codes binary, places binary, ours binary, theirs binary, ids array<long>, sizes array<long>"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 6, *[pa.list_(pa.int64())] * 2]
    packed = marked.mapInArrow(pack, schema)
    parts = packed.groupBy("group").applyInArrow(lambda t: _score_group(sent.value, t), "block long, places binary, ours binary, theirs binary, ids array<long>, sizes array<long>")
    scored = parts.groupBy("block").applyInArrow(_add_up, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
