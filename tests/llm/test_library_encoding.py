import os
import random

import pytest

from gmpflow.llm import library_encoding
from gmpflow.llm.library_encoding import LibraryEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Parts of made-up texts: all kinds of white space, signs, contractions, letters and special strings.
PARTS = [*" \n\t\x1c\x85\xa0 　'.,-_“—()·²½1aZéß×ž日ж", " ", " ", "  ", "\r\n", "'s", "'re", "’s", "the", "word", "😀", "<|endoftext|>", "<|endof"]


@pytest.mark.parametrize("remembered", [0, 200, 800_000])
def test_joined_pieces_equal_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(library_encoding, "REMEMBERED", remembered)
    draw, encoder = random.Random(8), LibraryEncoder(TOKENIZER)
    for _ in range(3):
        texts = ["".join(draw.choices(PARTS, k=draw.choice([0, 1, 2, 5, 40]))) for _ in range(2000)]
        ids, bounds = encoder.encode([t.encode() for t in texts])
        whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == whole
        assert len(encoder.pieces) == len(encoder.sizes) <= remembered


def test_each_word_is_encoded_once_whatever_follows_it():
    encoder = LibraryEncoder(TOKENIZER)
    encoder.encode([b"A word, a word. A word; a word\nA word  (a word)"])
    assert sorted(encoder.pieces.to_pylist()) == sorted(["A", " A", "a", " a", " word", " word  (", ",", ".", ";", ")", "\n"])
