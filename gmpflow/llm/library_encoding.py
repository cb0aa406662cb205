"""Encoding with the ``tokenizers`` library at the cost of the distinct words only."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gmpflow.llm.pieces import byte_alphabet, piece_bounds, special_strings, token_bytes, tokenizer_spec

#: Distinct pieces that a worker remembers, and the most bytes of one.
REMEMBERED, LONGEST = 800_000, 64
#: A space and Latin letters: the pre-tokenizer never parts these.
WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"


class LibraryEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Word frequencies are skewed, so a worker lets the library encode each distinct piece of
    text once and joins the remembered ids. Texts with special strings are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer_spec(path)
        self.tokenizer, self.word_tokenizer = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self.tokenizer, self.word_tokenizer):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        space = next(char for char, byte in byte_alphabet().items() if byte == 0x20)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([to_bytes, pre_tokenizers.Split(space, "merged_with_next")])
        self.special = tuple(s.encode() for s in special_strings(path))
        self.opens = np.array([t.startswith(b" ") for t in token_bytes(path)])
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.sizes = np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has.

        Many words go to the library in one string, which is only parted before spaces. There
        each word starts at a token that begins with a space, and no other token does.
        """
        found = [np.empty(0, dtype="<u4")]
        for i in range(0, len(words), 500):
            text = "".join(words[i : i + 500].to_numpy(zero_copy_only=False))
            found.append(np.array(self.word_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4"))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))

    def _encode_others(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has; the library gets each piece alone."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype="<u4"), np.array([len(ids) for ids in found], dtype=np.int64)

    def _remember(self, pieces: pa.LargeStringArray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep new pieces while there is room; the frequent ones turn up first."""
        kept = pc.binary_length(pieces).to_numpy() <= LONGEST
        kept[REMEMBERED - len(self.pieces) :] = False
        if kept.any():
            self.pieces = pa.concat_arrays([self.pieces, pieces.filter(pa.array(kept))])
            self.ids = np.concatenate([self.ids, ids[np.repeat(kept, sizes)]])
            self.sizes = np.concatenate([self.sizes, sizes[kept]])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given in UTF-8, one after another, and where each text's ids start (and the end)."""
        data, edges = b"".join(texts), np.cumsum([0, *map(len, texts)])
        bounds = piece_bounds(data, edges, self.special)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary
        place = pc.index_in(distinct, value_set=self.pieces).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        is_word = pc.match_substring_regex(distinct.take(pa.array(new)), WORD).to_numpy(zero_copy_only=False)
        new = np.concatenate([new[is_word], new[~is_word]])
        place[new] = len(self.sizes) + np.arange(len(new))

        learned, n_words = distinct.take(pa.array(new)), int(is_word.sum())
        parts = self._encode_words(learned[:n_words]), self._encode_others(learned[n_words:])
        new_ids, new_sizes = map(np.concatenate, zip(*parts))
        ids, sizes = np.concatenate([self.ids, new_ids]), np.concatenate([self.sizes, new_sizes])
        self._remember(learned, new_ids, new_sizes)

        place = place[pieces.indices.to_numpy()]
        counts = sizes[place]
        ends = np.cumsum(np.append(0, counts))
        taken = np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], counts)
        taken += np.arange(len(taken))
        return ids[taken], ends[np.searchsorted(bounds, edges)]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return LibraryEncoder(path)
