"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows.

All tables here have nulls, empty texts, repeated rows and an extra column whose name clashes with
names that operators use inside. The texts are random words made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gmpflow.llm import decontamination, domain_scores, html_text, language_id, near_duplicates, pair_index_bpe, permutation_index, token_counts, token_files, warc
from gmpflow.llm.library_encoding import library_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
ODD = [None, "", " ", "  ", "a", "\n a  b", "a   b", "a\n <|endoftext|>  b", "aaaaaaaaaaaa", "don't I'll 'S ''s", "日本語 １２ ½ é", "՘x ", "x" * 40_000, "a \n"]


def words(draw, n, stock=300):
    return " ".join("".join(chr(97 + (k * 7 + i * i) % 26) for i in range(2 + k % 6)) for k in (draw.randrange(stock) for _ in range(n)))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    base = [words(draw, draw.randrange(3, 200)) for _ in range(60)]
    near = []
    for text in base[:25]:
        parts = text.split()
        for at in range(0, len(parts), draw.randrange(8, 60)):
            parts[at] = words(draw, 1)
        near.append(" ".join(parts).upper())
    return ODD + base + near + base[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, cluster string").repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def rows_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size, monkeypatch):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = rows_by_id(near_duplicates.near_duplicate_groups(docs, words=size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)  # clusters of several blocks
    assert rows_by_id(near_duplicates.near_duplicate_groups(docs, words=size)) == found


def test_near_duplicates_without_ids(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e"), (4, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicate_groups(rows).select("component_id", "kept").collect()), key=str)
    assert found == [(4, False), (4, True), (4, True), (None, True)]


@pytest.mark.parametrize("part", [1 << 20, 700])
def test_benchmark_items_equal_a_plain_search(spark, docs, texts, part, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part)  # one automaton or several
    # made-up passages with characters whose bytes are white space in Latin-1
    foreign = ["voilà déjà le mot à dire à tous là où il va", "хор поёт в холодных хатах о том как хорошо дома и тихо", "全角 文字 入 力 中 文 字 符 在 这 里 吗"]
    docs = docs.union(spark.createDataFrame([(len(texts) + i, f"{words(random.Random(i), 9)} {t} end", "x") for i, t in enumerate(foreign)], docs.schema))
    texts = texts + [f"{words(random.Random(i), 9)} {t} end" for i, t in enumerate(foreign)]
    items = [(1, texts[20]), (2, " ".join(texts[30].split()[5:18])), (3, "a"), (4, None), (5, "--"), (1, texts[20]), (None, texts[40])]
    items += [(6 + i, t) for i, t in enumerate(foreign)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    found = rows_by_id(decontamination.find_benchmark_items(docs, benchmark))
    for i, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for item, passage in items:
            other = cut(passage)
            for window in {tuple(other[k : k + 10]) for k in range(max(1, len(other) - 9))} if other else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        names.add("" if item is None else str(item))
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert [w for a, b in row.spans for w in cut(text[a:b])] == [own[k] for k in sorted(hit)]
    assert all(str(6 + i) in found[len(texts) - len(foreign) + i]["items"] for i in range(len(foreign)))


def test_an_empty_benchmark_finds_nothing(spark, docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_items(docs, empty).where("n_hit > 0 or size(items) > 0").count() == 0


def test_pair_index_encodes_and_decodes_as_the_library(docs, texts, ids):
    found = rows_by_id(pair_index_bpe.encode_documents(docs, TOKENIZER))
    assert {i: r["ids"] for i, r in found.items()} == dict(enumerate(ids))
    assert {i: r.decoded for i, r in found.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert found[20].ids_sha256 == hashlib.sha256(np.array(ids[20], "<u4").tobytes()).hexdigest()


def test_token_counts_and_splicing(docs, texts, ids):
    found = rows_by_id(token_counts.count_tokens(docs, TOKENIZER, limit=50))
    assert {i: (r.n_bytes, r.n_tokens, r.over_limit) for i, r in found.items()} == {i: (len((t or "").encode()), len(e), len(e) > 50) for i, (t, e) in enumerate(zip(texts, ids))}
    encoder = library_encoder(TOKENIZER)
    for text, own in zip(texts, ids):
        for window, overlap in ((40, 8), (100, 3), (7, 2)):
            assert len((text or "")) > 5000 or token_counts.spliced_count(encoder, text or "", window, overlap) == len(own)


def test_token_files_round_trip(spark, docs, ids, tmp_path):
    folder = str(tmp_path / "tokens")
    assert token_files.write_token_files(docs, folder, TOKENIZER, end_id=2) > 0
    found, at = rows_by_id(token_files.read_token_files(spark, folder)), 0
    for i, own in enumerate(ids):
        own = [*own, 2]
        assert (found[i].start, found[i].n_tokens, found[i]["ids"], found[i].ids_crc32) == (at, len(own), own, zlib.crc32(np.array(own, "<u4").tobytes()))
        at += len(own)


def test_archives_round_trip_and_salvage(spark, tmp_path):
    html = ["<p>" + "x" * 200, "<p>" + "y" * 300, "<p>" + "x" * 200, None, "", "short", "short", "é" * 60]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    folder = tmp_path / "archives"
    warc.write_archives(pages, str(folder))
    records = warc.read_archives(spark, str(folder)).orderBy("archive", "offset").collect()
    by_id = {r.record_id: r for r in records}
    assert len(by_id) == len(html) and {i for i, r in by_id.items() if r.record_type == "revisit"} == {"urn:page:2"}
    assert by_id["urn:page:2"].refers_to == "urn:page:0" and by_id["urn:page:2"].payload_bytes == 203
    for i, text in enumerate(html):
        row = by_id[f"urn:page:{i}"]
        assert row.payload_digest == hashlib.sha256((text or "").encode()).hexdigest()
        assert row.record_type == "revisit" or bytes(row.payload) == (text or "").encode()

    # damage made up for the test: a record with flipped bytes, rubbish between archives, plain records, a cut-off end
    whole = b"".join(path.read_bytes() for path in sorted(folder.glob("*.warc.gz")))
    first = records[0].length
    damaged = bytearray(whole)
    damaged[first // 2 : first // 2 + 9] = b"\0" * 9
    plain = warc.build_record("90", None, b"plain", hashlib.sha256(b"plain").hexdigest(), None, "2000-01-01T00:00:00Z")
    wrong = warc.build_record("91", None, b"wrong", "0" * 64, None, "2000-01-01T00:00:00Z")
    other = tmp_path / "damaged"
    other.mkdir()
    (other / "one.warc.gz").write_bytes(bytes(damaged) + b"rubbish" + plain + wrong + plain + whole[: first - 5])
    (other / "empty.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(other)).orderBy("offset").collect()
    assert [r.record_id for r in rows if r.problem is None].count("urn:page:90") == 2
    assert len([r for r in rows if r.problem is None]) == len(html) - 1 + 2 and len([r for r in rows if r.problem]) == 4
    assert sum(r.length for r in rows) == (other / "one.warc.gz").stat().st_size


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up archives: all records in one gzip member, digests in base 32, and a damaged payload that quotes a record.
    date = "2000-01-01T00:00:00Z"
    record = lambda i, payload: warc.build_record(str(i), None, payload, hashlib.sha256(payload).hexdigest(), None, date)
    draw = random.Random(8)
    payloads = [draw.randbytes(draw.randrange(60_000)) for _ in range(40)]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(record(i, p) for i, p in enumerate(payloads))))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert {r.record_id: bytes(r.payload) for r in rows} == {f"urn:page:{i}": p for i, p in enumerate(payloads)}
    assert sum(r.length for r in rows) == (tmp_path / "whole.warc.gz").stat().st_size

    other = tmp_path / "other"
    other.mkdir()
    own = base64.b32encode(hashlib.sha1(b"text").digest()).decode()
    sha1 = lambda payload: record(50, payload).replace(f"sha256:{hashlib.sha256(payload).hexdigest()}".encode(), f"sha1:{own}".encode())
    quoting = warc.build_record("51", None, b"see\r\n" + record(52, b"quoted"), "0" * 64, None, date)
    (other / "plain.warc").write_bytes(sha1(b"text") + sha1(b"next") + quoting + record(53, b"end"))
    rows = warc.read_archives(spark, str(other)).orderBy("offset").collect()
    assert [(r.record_id, r.problem) for r in rows] == [("urn:page:50", None), (None, "the payload doesn't match its digest"), ("urn:page:53", None)]


def test_neighbours_equal_all_distances_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 8)))]
    vectors += [(300 + i, vectors[7][1]) for i in range(40)]
    odd = [(400, None), (401, [0.0] * 8), (402, [None] + [1.0] * 7), (403, [float("nan")] * 8), (404, [float("inf")] * 8), (405, [1.0]), (None, [1.0] * 8)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(rows.where("vec_id % 20 = 0 or vec_id = 7"), rows).collect()
    for query, vector in vectors:
        if query % 20 == 0 or query == 7:
            near = sorted((float(np.sqrt(((np.array(v) - np.array(vector)) ** 2).sum())), i) for i, v in vectors if i != query)[:10]
            own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
            assert [r[1] for r in own] == [i for _, i in near] and np.allclose([r[2] for r in own], [d for d, _ in near])
    assert permutation_index.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_neighbour_recall_with_few_reranked():
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(4000, 32))
    pivots = vectors[:256]
    lists = permutation_index.nearest_pivots(vectors, pivots, 64)
    gains = permutation_index.footrule_gains(lists[:50], lists, 256)
    true = np.argsort(((vectors[None, :] - vectors[:50, None]) ** 2).sum(axis=2), axis=1)[:, 1:11]
    near = np.argsort(-gains, axis=1, kind="stable")[:, :600]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(true, near)]) >= 0.9


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    ends = {"aa": ["ung", "heit", "sch", "ä"], "bb": ["tion", "ing", "th", "ly"], "cc": ["ción", "ado", "os", "ñ"]}
    row = lambda i, lang: (i, " ".join(draw.choice("abcdefg") + draw.choice(ends[lang]) for _ in range(draw.randrange(3, 60))), lang)
    rows = [row(i, draw.choice(list(ends))) for i in range(600)]
    schema = "doc_id long, text string, lang string"
    model = language_id.train_language_model(spark.createDataFrame(rows[:400] + [(900, None, "aa"), (901, "x", None), (None, "x", "aa")], schema), examples=100)
    others = rows[400:] + [(910, None, None), (911, "12 !?", None), (912, "", None)]
    found = rows_by_id(language_id.identify_languages(spark.createDataFrame(others, schema), model))
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.97
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (910, 911, 912)) and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.train_language_model(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(others, schema), nothing).collect()} == {"und"}


@pytest.mark.parametrize("common", [1e-9, 0.002, 1])
def test_cross_entropy_difference_equals_a_plain_model(spark, docs, texts, common, monkeypatch):
    # all, some or no words and pairs are looked up without the exchange, which has several groups and blocks
    monkeypatch.setattr(domain_scores, "GROUP", 3000)
    monkeypatch.setattr(domain_scores, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(domain_scores, "SENT_IDS", 0 if common == 0.002 else 100)
    targets = spark.createDataFrame([(i,) for i in range(20, 50)] + [(20,), (None,)], "doc_id long")
    found = rows_by_id(domain_scores.cross_entropy_differences(docs, targets, common=common))

    cut = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    words, pairs = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for i, text in enumerate(texts):
        words[20 <= i < 50].update(cut(text))
        pairs[20 <= i < 50].update(zip(cut(text), cut(text)[1:]))
    known, total = len(words[True] | words[False]), words[True].total() + words[False].total()
    for i, text in enumerate(texts):
        own = cut(text)
        assert found[i].n_tokens == len(own)
        if not own:
            assert found[i].target_loss is None and found[i].score is None
            continue
        want = []
        for kind in (True, False):
            share = (words[kind].total() + 1) / (total + 2)
            alone = lambda w: (words[kind][w] + 20 * share) / (words[kind].total() + 20 * share * known)
            after = lambda v, w: (pairs[kind][v, w] + 2000 * share * alone(w)) / (words[kind][v] + 2000 * share)
            want.append(np.mean([-np.log2(p) for p in (alone(own[0]), *map(after, own, own[1:]))]))
        assert np.allclose([found[i].target_loss, found[i].background_loss, found[i].score], [*want, want[0] - want[1]], atol=1e-5)


def test_likeness_tells_texts_of_equal_letters_apart(spark):
    rows = [(i, " ".join(["stop the tar" if i % 2 else "spot the rat"] * 20)) for i in range(40)]
    found = rows_by_id(domain_scores.cross_entropy_differences(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i,) for i in range(1, 20, 2)], "doc_id long")))
    assert max(found[i].score for i in range(21, 40, 2)) < min(found[i].score for i in range(0, 40, 2)) - 1


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy {long}</div><div id="content"><h2>A &amp; B</h2><p>{long}<br>end<p> Short.
</p><ul><li>one</li></ul><p><b>{long}</p></div><div class="comments"><p>{long}</p></div><form>Mail</form><aside>See also</aside><footer>&copy;</footer></body></html>"""


def test_main_text_of_pages(spark):
    long = "word " * 50
    pages = [(1, "u", PAGE.format(long=long)), (2, None, None), (3, "u", ""), (4, "u", "plain &lt; text"), (5, "u", "<p>one<p>two &am"), (6, "u", "<nav>only</nav>")]
    found = rows_by_id(html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    body = long.strip()
    assert found[1].text == "\n".join(["A & B", body + " end", "Short.", "one", body])
    assert [found[i].text for i in range(2, 7)] == ["", "", "plain < text", "one\ntwo &am", ""] and found[4].n_chars == 12


def test_page_layout_names_and_comments_in_articles():
    # Made-up page: the wrapper's name speaks of a sidebar that it doesn't hold, and comments are articles too.
    story = "A long line of the story that stands well above all others. " * 3
    comment = '<div class="comments"><article class="comment">First!</article><article>Nice story, thanks.</article></div>'
    body = f'<div class="page has-sidebar no-comments"><div class="ad">Buy now<article class="post tag-social"><p>{story}</p><p>End.</p></article>{comment}</div>'
    assert html_text.main_text(body) == f"{story.strip()}\nEnd."
    assert html_text.main_text(f'<div class="has-sidebar"><p>{story}</p></div><div class="sidebar"><p>{story}</p></div>') == story.strip()


def test_headlines_and_sections_beside_the_body_stay():
    story = "A long line of the story that stands well above all others."
    inner = f"<h1>Headline</h1><p>Intro.</p><div class='body'>{f'<p>{story}</p>' * 20}</div><div><p>Last section.</p></div>"
    want = "\n".join(["Headline", "Intro.", *[story] * 20, "Last section."])
    for tag in ("article", "main", "div"):
        assert html_text.main_text(f"<body><ul><li><a href='/'>Home</a></li></ul><{tag}>{inner}</{tag}></body>") == want


def test_forms_and_widgets_around_the_story_stay():
    # Made-up pages as site builders write them: one form around everything, and each block a widget.
    story = "A long line of the story that stands well above all others, and goes on for some more words."
    body = f"<h1>Headline</h1><p>{story}</p><p>Short.</p><p>{story}</p>"
    form = f'<form id="aspnetForm"><nav>Menu</nav><div>{body}</div><label>Mail</label><input><button>Send</button><div class="sidebar"><p>{story}</p></div></form>'
    assert html_text.main_text(f"<body>{form}</body>") == f"Headline\n{story}\nShort.\n{story}"
    widgets = "".join(f'<div class="elementor-widget-text-editor">{part}</div>' for part in ("<h2>Part</h2>", f"<p>{story}</p>", f"<p>{story}</p>"))
    for tag in ("article", "div"):
        assert html_text.main_text(f"<{tag}><p>{story}</p>{widgets}</{tag}><form><p>Your name</p></form>").startswith(f"{story}\nPart\n{story}\n{story}")


@pytest.mark.parametrize("wrapped", [False, True])
@pytest.mark.parametrize("headline", ["<h1>Headline</h1>", "<div><h1>Headline</h1></div>"])
def test_text_density_tells_unnamed_menus_and_notices_from_the_story(wrapped, headline, monkeypatch):
    # Made-up page without article elements or telling names.
    story = "A long line of the story that stands well above all others, and goes on for some more words."
    body = f"<div>{f'<p>{story}</p>' * 4}<p>Short.</p><p>{story}</p><p>The end.</p></div>"
    notices = "<div>Latest posts</div><ul><li><a href='/1'>One</a></li><li><a href='/2'>Two</a></li></ul><div>Imprint text</div>"
    page = f"<div>Login or register</div><div>Menu</div>{headline}<p>Intro.</p>{body}{notices}"
    page = f"<html><body>{f'<div>{page}</div>' if wrapped else page}</body></html>"
    want = "\n".join(["Headline", "Intro.", *[story] * 4, "Short.", story, "The end."])
    assert html_text.main_text(page) == want
    monkeypatch.setattr(html_text, "smoothed", lambda values, sigma: np.zeros(len(values)))
    assert html_text.main_text(page) != want  # without densities, nothing tells them apart


def test_paragraphs_written_as_boxes_or_bare_text_stay():
    story = "A long line of the story that stands well above all others, and goes on for some more words."
    assert html_text.main_text(f"<div><div>{story}</div><div>{story}</div><div>The end.</div></div>") == f"{story}\n{story}\nThe end."
    assert html_text.main_text(f"{story}<p>{story}</p><ul><li>one</li></ul>") == f"{story}\n{story}\none"


def test_empty_tables(spark, docs, tmp_path):
    none, pages = docs.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert pair_index_bpe.encode_documents(none, TOKENIZER).count() == 0
    assert token_counts.count_tokens(none, TOKENIZER).count() == 0
    assert domain_scores.cross_entropy_differences(none, none).count() == 0
    assert html_text.extract_main_text(pages).count() == 0
    token_files.write_token_files(none, str(tmp_path / "t"), TOKENIZER, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
    warc.write_archives(pages, str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
