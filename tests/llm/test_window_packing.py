"""Packed windows: every token in one place, no gaps and no padding. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gmpflow.llm.rank_encoding import rank_encoder
from gmpflow.llm.window_packing import fillings, pack_documents, place_lengths, solve_repeats, whole_repeats

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a   b \n\n", "<|endoftext|> x<|endoftext|>", "x" * 5000, " " * 3000 + "a", "日本語 １２ ½ é 🙂", "don't I'll 'S ''s", "͸\U0001fae9 a"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    return ODD + [" ".join(draw.choices(["one", "three", "Seven", "12", "été,"], k=draw.randrange(1, 400))) for _ in range(150)] + ["ten " * 900]


def test_ids_equal_the_library(texts):
    library, own = Tokenizer.from_file(TOKENIZER), rank_encoder(TOKENIZER)
    for plain in (False, True):
        library.encode_special_tokens = plain
        assert [own.encode(t or "", special=not plain).tolist() for t in texts] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("window", [2, 64, 256])
def test_each_token_has_one_place(spark, texts, window):
    library = Tokenizer.from_file(TOKENIZER)
    expected = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 7], dtype="<u4") for t in texts]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int, part int").repartition(4)
    pieces = pack_documents(docs, TOKENIZER, 7, window).collect()
    documents, sequences = {}, {}
    for p in pieces:
        assert p.length > 0 and p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) and p.doc_tokens == len(expected[p.doc_id])
        documents.setdefault(p.doc_id, []).append((p.start, p.ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, ids in enumerate(expected):
        own = sorted(documents[i])
        assert [s for s, _ in own] == np.cumsum([0, *(len(x) for _, x in own)])[:-1].tolist() and np.concatenate([x for _, x in own]).tolist() == ids.tolist()
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for _, own in sorted(sequences.items()):
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        sizes.append(sum(n for _, n in own))
    assert all(n & (n - 1) == 0 for n in sizes) and sizes == sorted(sizes, reverse=True) and sum(n < window for n in sizes) < window.bit_length()


def test_no_rows_and_rows_without_ids(spark):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), TOKENIZER, 1).collect() == []
    found = pack_documents(spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, None)], schema), TOKENIZER, 1, with_ids=False).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 1), (0, 2), (3, 2), (3, 2)]


def test_combinations_use_most_documents_and_none_twice():
    window = 128
    draw = np.random.default_rng(0)
    histogram = np.bincount(draw.integers(1, 70, 100_000), minlength=window)
    sizes, lengths = fillings(window)
    assert (lengths.sum(axis=0) == sizes).all() and len({*zip(sizes, *lengths)}) == len(sizes)
    repeats = solve_repeats(histogram, lengths)
    whole = whole_repeats(histogram, lengths, repeats)
    used = sum(np.bincount(row, whole, window) for row in lengths)
    used[0] = 0
    assert repeats.min() >= 0 and whole.min() >= 0 and (used <= histogram).all() and used.sum() > 0.95 * histogram.sum()
    places = place_lengths(histogram, np.zeros(window, dtype=np.int64), window)
    length = np.repeat(np.arange(window), histogram)
    rank = np.arange(len(length)) - np.repeat(np.cumsum(histogram) - histogram, histogram)
    starts = places.tails(length, rank)
    order = np.argsort(starts)
    assert (starts[order] == np.cumsum(length[order]) - length[order]).all()
