"""The stages from raw documents to token ids, on small made-up rows."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_corpus_operators import words

SCHEMA = "doc_id long, text string, lang string"


def stored(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def kept(df):
    return sorted((row.doc_id, row.text) for row in df.collect())


def test_documents_without_language_labels_stay(spark, tmp_path):
    rows = [(1, "some plain words", None), (2, "слова", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for own in (docs, docs.drop("lang")):
        assert kept(corpus_pipeline.known_language(spark, own, str(tmp_path))) == [(1, "some plain words"), (2, "слова")]


def test_languages_are_learned_from_a_separate_table(spark, tmp_path):
    labelled = spark.createDataFrame([(i, words(random.Random(i), 20), "aa") for i in range(30)], SCHEMA)
    docs = stored(spark, [(1, "some plain words", None), (3, "12 !?", None)], tmp_path / "documents")
    assert kept(corpus_pipeline.known_language(spark, docs, str(tmp_path), labelled)) == [(1, "some plain words")]


def test_stages_decide_for_each_row(spark, tmp_path):
    one, two, three, passage = (words(random.Random(i), 40) for i in range(4))
    near = one + " more"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, near), (7, one), (7, two), (None, two), (None, three), (8, three + " " + passage), (8, "clean words"), (None, passage), (9, "12"), (9, "letters")]
    docs = stored(spark, [(i, t, "aa") for i, t in rows], tmp_path / "documents")
    assert kept(corpus_pipeline.known_language(spark, docs, str(tmp_path)).where("doc_id = 9")) == [(9, "letters")]
    groups = kept(corpus_pipeline.one_of_each_group(spark, docs.where("doc_id is null or doc_id = 7"), str(tmp_path)).fillna(-1, "doc_id"))
    assert groups == sorted([(7, one), (7, two), (-1, three), (-1, passage)])
    clean = kept(corpus_pipeline.without_benchmark(spark, docs.where("doc_id is null or doc_id = 8"), str(tmp_path)).fillna(-1, "doc_id"))
    assert clean == sorted([(-1, near), (-1, two), (-1, three), (8, "clean words")])


def test_rows_without_words_are_joined_by_id_and_text(spark, tmp_path):
    rows = [(1, ""), (1, ""), (1, " "), (2, ""), (2, None), (2, None), (3, "a b"), (1, "a B")]
    docs = stored(spark, [(i, t, "aa") for i, t in rows], tmp_path / "documents")
    found = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, ""), (1, " "), (1, "a B"), (2, ""), (2, None)], key=str)


def test_all_stages_from_stored_documents(spark, tmp_path):
    # Made-up texts in two languages; the table has columns named like those that the stages use inside.
    ends = {"aa": ["ung", "heit", "sch"], "bb": ["tion", "ing", "th"]}
    text = lambda i, lang, n=40: " ".join(random.Random(i * 100 + k).choice("abcdefg") + random.Random(i * 99 + k).choice(ends[lang]) + str(i * k % 89) for k in range(n))
    rows = [(i, text(i, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    passage = text(500, "aa")
    rows += [(50, rows[3][1], None), (51, rows[4][1] + " more", None), (52, text(501, "bb", 20) + " " + passage, None), (53, "12 !?", "aa"), (54, None, "aa"), (None, text(502, "bb"), None)]
    names = ["_row", "_file", "_place", "_metadata", "component_id"]
    documents = spark.createDataFrame([(*row, *names) for row in rows], SCHEMA + "".join(f", {name} string" for name in names))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row["ids"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t, _ in [*rows[:40], rows[-1]]}

    documents.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
