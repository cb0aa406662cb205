"""Finding benchmark questions and answers inside documents with one Aho-Corasick automaton."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.words import LOWER, grouped, utf8, word_spans

#: Bytes of words: digits, lower-case letters and everything beyond ASCII.
IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Lower-cases A-Z and turns all that is no word into spaces.
_NORMAL = bytes(LOWER[b] if IS_WORD[LOWER[b]] else 32 for b in range(256))
#: Bytes of benchmark text in one automaton. Each word starts a pattern, so the automaton takes several hundred times as much.
BENCHMARK_BYTES = 1 << 20


def windows(text: bytes, words: int) -> set[str]:
    """All runs of ``words`` normalised words, or the whole sequence of a shorter text, with spaces around."""
    found = [word.decode("latin-1") for word in text.translate(_NORMAL).split()]  # str.split also cuts inside characters such as à
    return {f" {' '.join(found[i : i + words])} " for i in range(max(1, len(found) - words + 1))} if found else set()


@lru_cache(maxsize=1)
def _automaton(patterns: bytes) -> ahocorasick.Automaton:
    """Built once in each worker; each pattern carries its length in words and the items it stands in."""
    automaton = ahocorasick.Automaton()
    for pattern, items in pickle.loads(patterns).items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, items))
    automaton.make_automaton()
    return automaton


def find_items(text: bytes, normal: str, automaton: ahocorasick.Automaton) -> tuple[list[int], list[tuple[int, int, int, int]]]:
    """The numbers of the items found, and the hit passages: first word, word after the last, first character, character after the last.

    ``normal`` is the text with single spaces between its normalised words and around them;
    the automaton reads it once. Words are then counted back to the original bytes, and those to characters.
    """
    ends, lengths, items = [], [], set()
    for end, (length, own) in automaton.iter(normal):
        ends.append(end)
        lengths.append(length)
        items.update(own)
    if not ends:
        return [], []
    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), dtype=np.uint8) == 32)
    last = np.searchsorted(spaces, ends)
    change = np.zeros(len(spaces), dtype=np.int64)
    np.add.at(change, last - np.array(lengths), 1)
    np.add.at(change, last, -1)
    hit = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    raw = np.frombuffer(text, dtype=np.uint8)
    starts, stops = word_spans(np.frombuffer(text.translate(_NORMAL), dtype=np.uint8), IS_WORD)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = (edges[::2], edges[1::2], characters[starts[edges[::2]]], characters[stops[edges[1::2] - 1]])
    return sorted(items), list(zip(*(column.tolist() for column in runs)))


def joined_runs(runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Passages found by several automata; those that overlap or touch become one."""
    found: list[tuple[int, int, int, int]] = []
    for run in sorted(runs):
        if found and run[0] <= found[-1][1]:
            last = found.pop()
            run = (last[0], max(last[1], run[1]), last[2], max(last[3], run[3]))
        found.append(run)
    return found


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, words: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` for every row of ``docs``.

    Both texts are cut into words of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. Each run of ``words`` words of an item is looked for; an item of fewer
    words, but not none, is looked for as a whole. ``n_hit`` counts the document's words that
    stand in any such run, ``items`` lists the ids found as sorted strings, and ``spans`` the hit
    passages as start and end characters of the original text.

    Benchmark texts of up to ``BENCHMARK_BYTES`` are gathered for one automaton. Larger benchmarks are dealt to several,
    each of which reads all documents, and what they find is joined for each row. Null and empty texts have no words; an
    item without an id counts as the id "". Repeated items count once, repeated documents each for themselves.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text_column).alias("text")).dropna().distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn("row", F.monotonically_increasing_id())
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    found = [_search(rows, items.where(part == i) if parts > 1 else items, words) for i in range(parts)]
    if parts > 1:
        every = reduce(DataFrame.unionAll, found).groupBy("row")
        lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.flatten(F.collect_list("runs")).alias("runs")]
        found = [every.agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *lists).select(*_FOUND).mapInArrow(_join_runs, _SCHEMA)]
    hits = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["first"])
    spans = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return found[0].select("doc_id", "n_words", hits.alias("n_hit"), "items", spans.alias("spans"))


_FOUND = ["row", "doc_id", "n_words", "items", "runs"]
_RUN = ["first", "stop", "start", "end"]
_SCHEMA = "row long, doc_id long, n_words long, items array<string>, runs array<struct<first: long, stop: long, start: long, end: long>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN]))


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [[dict(zip(_RUN, run)) for run in joined_runs([tuple(r[name] for name in _RUN) for r in own])] for own in batch.column("runs").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in _FOUND[:-1]), pa.array(runs, _RUNS)], names=_FOUND)


def _search(rows: DataFrame, items: DataFrame, words: int) -> DataFrame:
    """What one automaton of all these items finds in each row."""
    gathered = items.collect()
    names = sorted({row.item for row in gathered})
    number = {name: i for i, name in enumerate(names)}
    owners = defaultdict(set)
    for row in gathered:
        for window in windows(row.text.encode(), words):
            owners[window].add(number[row.item])
    patterns = rows.sparkSession.sparkContext.broadcast(pickle.dumps({w: tuple(sorted(own)) for w, own in owners.items()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(patterns.value)
        for batch in batches:
            done = 0
            for texts in grouped(utf8(batch.column("text"))):
                found = []
                for text in texts:
                    own = text.translate(_NORMAL).split()
                    normal = (b" " + b" ".join(own) + b" ").decode("latin-1")
                    hit, runs = find_items(text, normal, automaton) if len(automaton) else ([], [])
                    found.append((len(own), [names[i] for i in hit], [dict(zip(_RUN, r)) for r in runs]))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.list_(pa.string()), _RUNS))]
                ids = [batch.column(name).slice(done, len(texts)) for name in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*ids, *columns], names=_FOUND)
                done += len(texts)

    return rows.mapInArrow(run, _SCHEMA)
