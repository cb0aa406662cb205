"""Byte-pair encoding by an index from each pair to all its places in a partition, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.pieces import byte_alphabet, cut, forget, plain, special_strings, token_bytes, tokenizer_spec

#: How byte-level BPE parts text before merging: English contractions, then runs of letters,
#: numbers or other signs with at most one space in front, then white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text whose words are merged together, and distinct pieces that a worker remembers.
GATHERED, REMEMBERED = 2 << 20, 300_000


class PairIndexEncoder:
    """Merges all distinct words of a large block of text at once, one rank after another."""

    def __init__(self, path: str):
        spec, alphabet = tokenizer_spec(path), byte_alphabet()
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self.second = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.width = max(vocab.values()) + 1
        pairs = self.first * self.width + self.second
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.of_byte = np.zeros(256, dtype=np.int64)
        for char, byte in alphabet.items():
            self.of_byte[byte] = vocab[char]
        self.split = regex.compile(PRE_TOKENS)
        self.special = special_strings(path)
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = token_bytes(path)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1 if the vocabulary doesn't merge it."""
        pairs = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's ids start (and the end).

        ``places`` maps the rank of each pair to the positions of its left symbol. The least
        active rank is applied at all its places at once; the pairs that this makes are new
        entries. A place counts only if the pair is still there when its rank comes up.
        """
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(sizes)
        ids = np.append(self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)], -1)
        count = len(ids) - 1
        after = np.arange(1, count + 2)
        after[ends[sizes > 0] - 1] = count  # the last symbol of a word has no neighbour
        before = np.full(count + 1, count)
        inner = np.flatnonzero(after[:count] < count)
        before[after[inner]] = inner
        alive = np.ones(count, dtype=bool)
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def post(left: np.ndarray) -> None:
            ranks = self._rank(ids[left], ids[after[left]])
            left, ranks = left[ranks >= 0], ranks[ranks >= 0]
            if not len(left):
                return
            order = np.argsort(ranks, kind="stable")
            left, ranks = left[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if rank not in places:
                    heapq.heappush(active, rank)
                places[rank].append(left[a:b])

        post(inner)
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            left = lists[0] if len(lists) == 1 else np.concatenate(lists)
            first, second = self.first[rank], self.second[rank]
            left = left[alive[left] & (ids[left] == first) & (ids[after[left]] == second)]
            if first == second and len(left) > 1:  # of overlapping places, every second one from the left
                left = np.unique(left)
                new_run = np.append(True, after[left[:-1]] != left[1:])
                number = np.arange(len(left))
                left = left[(number - np.maximum.accumulate(np.where(new_run, number, 0))) % 2 == 0]
            if not len(left):
                continue
            gone = after[left]
            ids[left] = self.merged[rank]
            alive[gone] = False
            after[left] = after[gone]
            has_next = left[after[left] < count]
            before[after[has_next]] = has_next
            has_previous = before[left]
            post(np.concatenate([has_next, has_previous[has_previous < count]]))  # a place posted twice does no harm
        kept = np.append(0, np.cumsum(alive))
        return ids[:count][alive], kept[np.append(0, ends)]

    def words(self, text: str) -> list[str]:
        """The words that merging never joins.

        Characters newer than Python's own Unicode tables are neither letters nor numbers to the
        ``tokenizers`` library, but may be to ``regex``; a private character takes their place.
        """
        if text and max(text) >= "\u0530":
            view = "".join("\ue000" if unicodedata.category(c) == "Cn" else c for c in text)
            if view != text:
                return [text[slice(*m.span())] for m in self.split.finditer(view)]
        return self.split.findall(text)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces; each distinct word in them is merged once."""
        parted = [self.words(plain(p)) for p in pieces]
        words = list({w for found in parted for w in found})
        ids, bounds = self.merge_words([w.encode() for w in words])
        data, bounds = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
        encoded = {w: data[a:b] for w, a, b in zip(words, bounds, bounds[1:])}
        self.known.update((p, encoded[found[0]] if len(found) == 1 else b"".join(map(encoded.__getitem__, found))) for p, found in zip(pieces, parted))

    def pieces(self, text: str) -> list[str]:
        """The pieces of any text; special strings are pieces of their own, after a NUL and a space."""
        found = cut(text, self.special)
        if found is not None:
            return found
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        out = []
        for part in parts:
            out += ["\0 " + part + " "] if part in self.special_ids else [w + " " for w in self.words(part)]
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for content, i in self.special_ids.items():
            self.known["\0 " + content + " "] = np.array([i], dtype="<u4").tobytes()
        new: set[str] = set()
        for text in texts:
            new.update(self.pieces(text))
        new.difference_update(self.known.keys())
        if new:
            self.learn(list(new))
        look = self.known.__getitem__
        for text in texts:
            yield b"".join(map(look, self.pieces(text)))
        forget(self.known, REMEMBERED)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        look = self.tokens.__getitem__
        return b"".join(map(look, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def pair_index_encoder(path: str) -> PairIndexEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return PairIndexEncoder(path)


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, total = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            held.append(part)
            total += part.column("text").cast(pa.large_string()).nbytes
            if total >= size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True, with_decoded: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``ids`` and ``decoded``, for each row.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, at a path that every
    executor has. Ids equal those of the ``tokenizers`` library without added special
    tokens; special strings in a text become their own ids. The digests are SHA-256 of the
    ids as little-endian unsigned 32-bit integers and of the decoded text in UTF-8.
    Null texts count as empty: no ids, and an empty decoded text. Rows are independent, so
    repeated rows and ids give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_index_encoder(tokenizer)
        for table in _gathered(batches, GATHERED):
            texts = table.column("text").cast(pa.large_string()).fill_null("").to_pylist()
            rows: list[tuple] = []
            for ids in encoder.encode(texts):
                decoded = encoder.decode(ids)
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                rows.append(row + (np.frombuffer(ids, dtype="<u4").astype(np.int32),) * with_ids + (decoded,) * with_decoded)
            columns = [pa.array(column, kinds[name]) for column, name in zip(zip(*rows), names)]
            out = pa.Table.from_arrays([table.column("doc_id"), *columns], names=["doc_id", *names])
            yield from out.to_batches(max_chunksize=256 if with_ids or with_decoded else None)

    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "ids": pa.list_(pa.int32()), "decoded": pa.string()}
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids + ["decoded"] * with_decoded
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids + ", decoded string" * with_decoded
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, schema)
