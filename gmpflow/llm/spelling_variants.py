"""Grouping spelling variants of words by an index of grams whose length varies with their frequency."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.words import LOWER, utf8
from gmpflow.session import materialize, shared_dir

#: Letters of words in UTF-8 after A-Z are lower-cased: a-z and the code points from U+00C0 to U+00FF.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Distinct words that a counting task holds before it gives their numbers on.
HELD = 200_000
#: Lengths of the shortest and longest grams, and how often one may occur before it is made longer.
SHORTEST, LONGEST, COMMON = 3, 9, 20
#: Grams that the dictionary may list as frequent, so it can be sent to all workers.
DICTIONARY = 500_000
_START, _END = "\x02", "\x03"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def numbers() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in held]), pa.array(held.values(), pa.int64())], names=["word", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in utf8(batch.column("text")):
            held.update(RUN.findall(text.translate(LOWER)))
            if len(held) >= HELD:
                yield numbers()
                held.clear()
    if held:
        yield numbers()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. Null and empty texts have none.
    """
    return docs.select(F.col(text_column).alias("text")).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def decompose(word: str, frequent: dict[str, int], longest: int) -> tuple[list[tuple[int, str]], int]:
    """The variable-length grams of a word with their places, and how many of them a single edit can change.

    The gram at each place goes on for as long as it is frequent, so it depends on its own characters
    only, and an edit changes just the grams that reach over it.
    """
    marked = _START + word + _END
    grams, over = [], [0] * (len(marked) + 1)
    for at in range(len(marked) - SHORTEST + 1):
        end = at + SHORTEST
        while end < len(marked) and end - at < longest and marked[at:end] in frequent:
            end += 1
        grams.append((at, marked[at:end]))
        over[at] += 1
        over[end] -= 1
    affected = most = 0
    for change in over[:-2]:  # the end mark itself is never edited
        affected += change
        most = max(most, affected)
    return grams, most


def _letters(word: str) -> int:
    """64 bits that tell letters with odd numbers apart; one edit changes at most two of them."""
    bits = 0
    for letter in word:
        bits ^= 1 << (ord(letter) * 37 & 63)
    return bits - (bits >> 63 << 64)


def _postings(batches: Iterator[pa.RecordBatch], frequent: dict[str, int], min_length: int) -> Iterator[pa.RecordBatch]:
    """For each word its rarest grams: one more than an edit can change, so at least one of them is left in every near word.

    Grams are shorter than the shorter word of a pair. So each word is listed for pairs with words of its own length or longer
    ones, and once more for pairs with words that are shorter by one.
    """
    names, kinds = ["gram", "at", "length", "longer", "word", "n", "letters"], [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            letters = _letters(word)
            for longer in (False, True) if len(word) > min_length else (False,):
                length = len(word) - longer
                grams, affected = decompose(word, frequent, max(SHORTEST, min(LONGEST, length - 1)))
                grams.sort(key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))
                rows += [(gram, at, length, longer, word, n, letters) for at, gram in grams[: affected + 1]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words that differ by one inserted, deleted or replaced code point, both ways.

    ``words`` holds distinct words of at least ``min_length`` (4 or more) code points and their numbers ``n``.

    A dictionary lists the frequent grams, and each word is cut into grams that are long enough to be rare.
    An edit can change only a known number of a word's grams, so near words share a gram among one more
    than that of the rarest of each. In words of equal length it stands at the same place, otherwise at most one later
    in the longer word. Only lists of words that agree in all this are merged. Pairs whose letters differ too much
    are put aside at once, and the others are checked.
    """
    spark = words.sparkSession
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    sizes = F.array(*map(F.lit, range(SHORTEST, LONGEST)))
    grams = words.select(marked.alias("marked"), F.explode(sizes).alias("size")).where("size < length(marked)").select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("marked") - F.col("size") + 1), lambda at: F.substring("marked", at, F.col("size")))).alias("gram")
    )
    counts = materialize(grams.groupBy("gram").count().where(F.col("count") > COMMON))
    total = counts.agg(F.sum("count")).first()[0] or 0
    # fewer than DICTIONARY grams can have more than that part of all
    frequent = {row["gram"]: row["count"] for row in counts.where(F.col("count") > total // DICTIONARY).collect()}
    sent = spark.sparkContext.broadcast(frequent)

    folder = shared_dir(spark, "gram-postings")
    schema = "gram string, at int, length int, longer boolean, word string, n long, letters long"
    words.select("word", "n").mapInArrow(lambda batches: _postings(batches, sent.value, min_length), schema).write.parquet(folder)
    posted = spark.read.schema(schema).parquet(folder)
    places = F.explode(F.when(F.col("longer"), F.array("at", F.col("at") - 1)).otherwise(F.array("at"))).alias("at")
    others = posted.select("gram", "length", places, "longer", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("letters").alias("near_letters"))
    pairs = posted.where("not longer").drop("longer").join(others, ["gram", "length", "at"])
    pairs = pairs.where("(longer or word < near) and bit_count(letters ^ near_letters) <= 2 and levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(*(F.col(a).alias(b) for a, b in (("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n"))))))
    return pairs.select(both.alias("pair")).select("pair.*")


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``min_length`` code points and ``min_count`` occurrences.

    ``words`` has one row for each distinct ``word`` with its number ``n``; rows with a null are left out. ``n_near`` counts the
    near words, which differ by one code point. ``form`` is the most frequent of them (of equally frequent ones the
    first in code-point order) if it occurs at least ``ratio`` times as often as the word, else null, and
    ``root`` is the word that forms lead to in the end, or the word itself.
    """
    spark = words.sparkSession
    folder = shared_dir(spark, "counted-words")
    words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n").write.parquet(folder)
    known = spark.read.parquet(folder)
    near = near_words(known, min_length).groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    found = known.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best")).alias("best"))
    found = materialize(found.select("word", F.col("best.near").alias("form"), "n", "n_near", F.col("best.near_n").alias("form_n")))

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps that a root is away; numbers grow with each step, so chains are short and have an end
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_column: str = "text", **options: int) -> DataFrame:
    """``group_variants`` of all words in the texts of ``docs``; nulls, empty texts and repeated rows are counted as ``count_words`` says."""
    return group_variants(count_words(docs, text_column), **options)
