"""Token alignment against a plain comparison of all byte ranges. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gmpflow.llm import token_alignment
from gmpflow.llm.pieces import token_bytes
from gmpflow.llm.token_alignment import align_tokens, merge_path, overlaps

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_overlaps(a, b):
    spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a, b)]
    return {(i, j) for i, (p, q) in enumerate(spans[0]) for j, (r, s) in enumerate(spans[1]) if p < s and r < q}


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_find_all_overlaps(piece):
    draw = random.Random(piece)
    for _ in range(60):
        end = draw.randrange(1, 40)
        a, b = (np.array(sorted({*draw.choices(range(1, end + 1), k=draw.randrange(0, 30)), end})) for _ in range(2))
        i, j = merge_path(a, b, piece)
        assert (np.diff(i + j) <= piece + 1).all() and i[-1] == len(a) and j[-1] == len(b)
        left, right, closes_a, closes_b = overlaps(a, b, piece)
        assert len(left) == len(set(zip(left, right))) and set(zip(left.tolist(), right.tolist())) == plain_overlaps(a.tolist(), b.tolist())
        assert a[closes_a].tolist() == b[closes_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(texts):
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_tokens = token_bytes(BYTES)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        parts = [[byte_tokens[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append(None)
            continue
        ends = [np.cumsum([*map(len, p)]).tolist() for p in parts]
        links = [(a[i], b[j]) for i, j in plain_overlaps(*ends)]
        counts.update(set(links))
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, own) if last < e <= end) for ids, own in zip((a, b), ends)))
            last = end
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = {x: max(n for (y, _), n in counts.items() if y == x) for x, _ in counts}
    for row in rows:
        if row is None:
            yield (0, 0, 0, 0, 0, 0, "", "")
        else:
            a, b, links, groups = row
            yield a, b, groups.count(";") + 1, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest(), groups


@pytest.mark.parametrize("sent", [1 << 20, 20])
def test_alignment_equals_all_ranges(spark, monkeypatch, sent):
    draw = random.Random(2)
    stock = ["".join(draw.choices("abcdeinorst", k=draw.randrange(1, 9))) for _ in range(80)]
    texts = [None, "", " ", "a  b\n\n c ", "▁ x", "<s> </s> <|endoftext|> a", "日本語 é 🙂 \x00", "x" * 3000] + [" ".join(draw.choices(stock, k=draw.randrange(1, 60))) for _ in range(40)]
    texts += texts[8:12]
    monkeypatch.setattr(token_alignment, "SENT", sent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = align_tokens(docs, BYTES, PIECES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(plain_alignment(texts))
    assert align_tokens(docs.where("false"), BYTES, PIECES).collect() == []
