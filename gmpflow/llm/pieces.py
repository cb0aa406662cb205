"""Cutting text into pieces that a byte-level tokenizer encodes alone as it does in place.

The pre-tokenizer of byte-level BPE always parts a space from what stands before it, unless
both neighbours of the space are white space (or it ends the text after white space). So a
text can be cut before its single spaces and each distinct piece encoded only once.

A piece is written as ``str.split(" ")`` leaves it. It stands for itself with a space in
front; the first piece of a text, which has none, is marked by a space at its end.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

_UNSAFE = re.compile(r"\s (?:\s|\Z)")
_WIDE_SPACE = re.compile("|".join(c for c in map(chr, range(0x80, 0x3001)) if c.isspace()).encode())
_SPACE, _LETTER = (np.array([b < 0x80 and test(chr(b)) for b in range(256)]) for test in (str.isspace, str.isalpha))
_SIGN = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def plain(piece: str) -> str:
    """The text that a piece stands for."""
    return piece[:-1] if piece.endswith(" ") else " " + piece


def cut(text: str, special: tuple[str, ...]) -> list[str] | None:
    """The pieces of ``text``, or None if it must be encoded whole.

    Runs of white space around a space, and special strings, which end the pre-tokenizer's
    view of the text, make a cut unsafe.
    """
    if _UNSAFE.search(text) or any(s in text for s in special):
        return None
    pieces = text.split(" ")
    pieces[0] += " "
    return pieces


def piece_bounds(data: bytes, edges: np.ndarray, special: tuple[bytes, ...]) -> np.ndarray:
    """Where to cut joined UTF-8 texts into pieces that are encoded alone as in place, with both ends.

    ``edges`` are the ends of the texts, from 0 on. Cuts lie between texts, before a single space,
    around a single line feed, and where an ASCII letter meets an ASCII sign, except after an
    apostrophe, which may belong to the letters behind it. A text with a special string is one piece.
    """
    text = np.frombuffer(data, dtype=np.uint8)
    cuts = np.zeros(len(text) + 1, dtype=bool)
    if len(text):
        space, letter, sign = _SPACE[text], _LETTER[text], _SIGN[text]
        if not data.isascii():
            for found in _WIDE_SPACE.finditer(data):
                space[found.start() : found.end()] = True
        cuts[1:-1] = letter[:-1] & sign[1:] | sign[:-1] & letter[1:] & (text[:-1] != ord("'"))
        edge = np.zeros(len(text) + 1, dtype=bool)
        edge[edges] = True
        single = np.flatnonzero(space[1:-1] & ~space[:-2] & ~space[2:]) + 1
        single = single[~edge[single] & ~edge[single + 1]]
        feeds = single[text[single] == ord("\n")]
        cuts[single[text[single] == ord(" ")]] = cuts[feeds] = cuts[feeds + 1] = True
        if any(s in data for s in special):
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if any(data.find(s, start, end) >= 0 for s in special):
                    cuts[start:end] = False
    cuts[edges] = True
    return np.flatnonzero(cuts)


def forget(known: dict[str, bytes], limit: int) -> None:
    """Drop the newest entries beyond ``limit``; the oldest are the frequent ones, which turn up first."""
    while len(known) > limit:
        known.popitem()


@lru_cache(maxsize=4)
def tokenizer_spec(path: str) -> dict:
    """The tokenizer's own JSON description; raises unless it is plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalisation and added spaces")
    return spec


def special_strings(path: str) -> tuple[str, ...]:
    return tuple(t["content"] for t in tokenizer_spec(path)["added_tokens"])


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that are printable Latin-1 stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token by id; added tokens are their own text."""
    spec, alphabet = tokenizer_spec(path), byte_alphabet()
    added = {t["id"]: t["content"] for t in spec["added_tokens"]}
    known = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in added}
    known |= {i: content.encode() for i, content in added.items()}
    return [known.get(i, b"") for i in range(max(known) + 1)]
