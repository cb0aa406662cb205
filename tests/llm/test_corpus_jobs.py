"""The columns that corpus jobs derive from their operators' results, on small made-up tables."""

import hashlib
import zlib

from gmpflow.llm import jobs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_pages_refer_to_the_first(spark, tmp_path):
    html = {-3: "x" * 100, 5: "x" * 100, 7: "x" * 99, 8: "x" * 99, 9: None, 12: "x" * 100}
    spark.createDataFrame([(i, "u", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {tuple(row) for row in jobs.archive_pages(spark, str(tmp_path)).collect()}
    assert found == {(i, len(h or ""), digest(h or ""), "revisit" if i in (5, 12) else "response", -3 if i in (5, 12) else None) for i, h in html.items()}


def test_overlap_names_items_in_the_order_of_their_text(spark, tmp_path):
    spark.createDataFrame([(10, "one two"), (9, "two three"), (1, "four")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, "One two three."), (2, "clean"), (3, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, jobs.benchmark_overlap(spark, str(tmp_path)).collect()))
    assert found == [(1, 3, 3, 2, digest("10,9"), True), (2, 1, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)]


def test_languages_are_learned_without_the_held_out_quarter(spark, tmp_path):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    # one language stands only on held-out documents, so it must never be predicted
    rows = [(i, "abc abd " * 5, "zz") if held_out(i) else (i, "xyz xyw " * 5 if i % 2 else "klm kln " * 5, "xx" if i % 2 else "kk") for i in range(80)]
    spark.createDataFrame(rows + [(None, "xyz xyw", None)], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert {i: row.held_out for i, row in found.items()} == {**{i: held_out(i) for i in range(80)}, None: False}
    assert {row.lang_pred for row in found.values()} <= {"xx", "kk", "und"} and all(found[i].lang_pred == lang for i, _, lang in rows if lang != "zz")
