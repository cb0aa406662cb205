"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from gmpflow.llm import spelling_variants
from gmpflow.llm.spelling_variants import count_words, decompose, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(words):
    known = {w: n for w, n in words if w and n and len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    first = {w: min(own, key=lambda v: (-known[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in first.items() if known[v] >= 5 * known[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    found = {"aaaaaa": 30, "aaaaaaa": 6, "aaaaaaaa": 6, "nanananana": 9, "anananana": 50, "banana": 5, "ßüéàçñ": 300, "ßüéàçñx": 60, "ßüéàçnx": 12, "short": 90, "seldom": 4}
    while len(found) < 700:
        word = "".join(draw.choice("abé") for _ in range(draw.randrange(5, 11)))
        found[word] = draw.choice([5, 6, 7, 26, 40, 300, 2000])
    return [*found.items(), (None, 7), ("nonumber", None)]


@pytest.mark.parametrize("common, dictionary", [(20, 500_000), (1, 500_000), (1, 100), (10_000, 500_000)])
def test_variants_equal_all_pairs(spark, words, monkeypatch, common, dictionary):
    monkeypatch.setattr(spelling_variants, "COMMON", common)
    monkeypatch.setattr(spelling_variants, "DICTIONARY", dictionary)
    table = spark.createDataFrame([(w, n, "x") for w, n in words], "word string, n long, near string")
    assert set(map(tuple, group_variants(table).collect())) == grouped(words)


def test_edits_leave_a_shared_gram():
    draw = random.Random(1)
    frequent = dict.fromkeys(("".join((a, b, c)) for a in "\x02ab" for b in "ab" for c in "ab"), 100) | {"aaaa": 50, "abab": 50}
    for _ in range(3000):
        word = "".join(draw.choice("ab") for _ in range(draw.randrange(6, 12)))
        at = draw.randrange(len(word))
        near = word[:at] + draw.choice(["", "a", "b", word[at] + "a", word[at] + "b"]) + word[at + 1 :]
        grams, affected = decompose(word, frequent, 5)
        left = Counter(g for _, g in grams) & Counter(g for _, g in decompose(near, frequent, 5)[0])
        assert len(grams) > affected and left.total() >= len(grams) - affected


def test_counted_words(spark):
    texts = [(1, "Don't DON'T\nÀb×c àb ß"), (2, None), (2, ""), (None, "don Ωmega " * 3)]
    found = {r["word"]: r["n"] for r in count_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {"don": 5, "t": 2, "Àb×c": 1, "àb": 1, "ß": 1, "mega": 3}
    assert group_variants(count_words(spark.createDataFrame([], "text string"))).collect() == []
