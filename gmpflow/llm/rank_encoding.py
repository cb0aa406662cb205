"""Byte-level BPE of whole texts through ``tiktoken``, which merges by ranks and is the fastest of the libraries here."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

from gmpflow.llm.pieces import token_bytes, tokenizer_spec

#: How byte-level BPE parts text before merging; possessive repeats never step back, so long runs stay cheap.
PRE_TOKENS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class RankEncoder:
    """Encodes texts exactly as the ``tokenizers`` library does with the same JSON file and no added special tokens."""

    def __init__(self, path: str):
        spec = tokenizer_spec(path)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError(f"the ids in {path} don't follow the order of its merges")
        self.tokens = token_bytes(path)
        ranks = {self.tokens[i]: i for i in vocab.values()}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; strings of special tokens in it become their ids, or else are plain text."""
        return self._encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return RankEncoder(path)
