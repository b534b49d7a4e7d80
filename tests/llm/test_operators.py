"""Each text operator against a plain computation, and on odd and missing rows."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random

import pytest
from pyspark.sql import functions as F

from deliveryaudit.llm import secret_scan
from deliveryaudit.llm.benchmark_leaks import benchmark_leaks
from deliveryaudit.llm.line_frequency import line_frequency_rules
from deliveryaudit.llm.line_repeats import drop_repeated_lines
from deliveryaudit.llm.near_copies import near_copies
from deliveryaudit.llm.repeated_passages import drop_repeated_passages
from deliveryaudit.llm.secret_scan import find_secrets, scan_secrets
from deliveryaudit.llm.site_quality import site_quality
from deliveryaudit.llm.site_templates import main_text, page_blocks
from deliveryaudit.llm.source_mix import mix_sources
from deliveryaudit.llm.suffix_tree import score_texts

LABELS = "doc_id long, quality int, toxic int"


def _quality(docs):
    return site_quality(docs, docs.sparkSession.createDataFrame([(3, 1, 0), (5, None, 1), (None, 0, 0)], LABELS))


def _leaks(docs):
    return benchmark_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))


OPERATORS = {
    "passages": drop_repeated_passages, "secrets": scan_secrets, "rules": line_frequency_rules, "quality": _quality, "mix": mix_sources,
    "scores": lambda docs: score_texts(docs, F.col("doc_id") % 5 == 1), "lines": drop_repeated_lines, "copies": near_copies,
    "pages": lambda docs: main_text(docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "line")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_input_row(name, odd_documents):
    docs = odd_documents.withColumn("topic", F.lit("t"))
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_leaks_take_odd_rows(odd_documents):
    found = {(r["doc_id"], r["item_id"]) for r in _leaks(odd_documents).collect()}
    assert {(3, 4), (9, 3), (None, 3)} <= found and (5, 5) not in found
    assert _leaks(odd_documents.limit(0)).count() == 0


def _texts(seed: int) -> list[str]:
    """Texts over few words that share passages."""
    draw = random.Random(seed)
    passages = [" ".join(draw.choices("abcdefghij", k=draw.randint(5, 60))) for _ in range(8)]
    return [" ".join([" ".join(draw.choices("abcdefghijklmnop", k=draw.randint(0, 40))), *draw.choices(passages, k=2)]) for _ in range(60)]


def test_repeated_passages(spark):
    texts, seen, expected = _texts(5), set(), []
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        expected.append((i, " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r["doc_id"], r["kept_text"]) for r in drop_repeated_passages(docs).collect()) == expected


def test_near_copies_form_chains(spark):
    base = [f"w{i}" for i in range(200)]
    # Each copy changes one more word than the one before, so the ends are linked only through the middle.
    texts = [" ".join(w if k >= 8 * i or k % 8 else f"v{k}" for k, w in enumerate(base)) for i in range(12)]
    texts += ["other words stand here alone", texts[2].upper()]
    sets = [{tuple(t.lower().split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()} == dict(enumerate(group))


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line that is long enough to be counted as one, really"
    texts = [f" {line.upper()}\nown {i}\n{line}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept_text"] for r in drop_repeated_lines(docs).collect()}
    assert kept == {i: texts[i] if i == 5 else f"own {i}" for i in range(6)}


def test_reparameterised_question_is_found(spark):
    question = "A train leaves at 9 and covers 120 km before it meets the other train near the old bridge"
    changed = question.replace("9", "7").replace("120", "85")
    docs = spark.createDataFrame([(1, f"intro words. {changed} and more"), (2, "a train leaves the station and nothing else happens near it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()] == [(1, 7)]


def test_questions_are_found_at_every_position(spark):
    numbers = "Compute the sum of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39."
    words = [f"w{c}" for c in "abcdefghijklmnopqr"]
    changed = " ".join([*words[:8], "other", "words", *words[10:]])
    docs = spark.createDataFrame([(10 * k + n, "so " * k + f"far. {text} The end") for k in range(5) for n, text in enumerate([numbers, changed])], "doc_id long, text string")
    items = spark.createDataFrame([(0, numbers), (1, " ".join(words))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()} == {(10 * k + n, n) for k in range(5) for n in range(2)}


def test_questions_made_of_numbers_are_found_word_for_word(spark):
    question = "12 15 18 21 24 27 30"
    docs = spark.createDataFrame([(1, f"Go on: {question} and so on"), (2, "Go on: 12 15 19 21 24 28 30 and so on"), (3, question)], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()) == [(1, 7), (3, 7)]


def test_near_copies_in_small_tiles(spark, monkeypatch):
    from deliveryaudit.llm import near_copies as module

    monkeypatch.setattr(module, "TILE_DOCUMENTS", 3)
    draw = random.Random(8)
    texts = [" ".join(["one phrase that all share", *draw.choices("abc", k=draw.randint(0, 3))]) for _ in range(60)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for _ in range(4):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()} == dict(enumerate(group))


def test_secrets_under_nested_encodings():
    secret = "password=notarealone99"  # made up for the test
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    text = f"see {packed} end"
    base, found, _, unread = find_secrets(text)
    assert base == [] and found == [(4, 4 + len(packed), "assign")] and unread == 0


def test_lines_shared_by_many_documents_are_boilerplate(spark):
    shared = "\n".join(" ".join(f"shared{k}x{w}" for w in range(10)) for k in range(9))
    texts = [f"{shared}\nown words of text {i}" for i in range(30)]
    copied = " ".join(f"copied{w}" for w in range(60)) + "\nand its last line"
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts + [copied] * 30)], "doc_id long, text string, source string")
    rows = {r["doc_id"]: (r["boilerplate_words"], r["kept"]) for r in line_frequency_rules(docs).collect()}
    assert rows == {i: (90, False) if i < 30 else (0, True) for i in range(60)}


@pytest.mark.parametrize("pack", [lambda x: x, gzip.compress])
@pytest.mark.parametrize("frame", ["see:\n{}\nThe end", "-----BEGIN CERTIFICATE-----\n{}\n-----END CERTIFICATE-----", "key {}"])
def test_secrets_in_wrapped_base64(pack, frame):
    noise = " ".join(random.Random(3).choices("abcdefghijklmnop", k=55))
    for shift in range(12):
        text = f"{noise}{'.' * shift} password=notarealone99 {noise}"  # made up for the test
        wrapped = base64.encodebytes(pack(text.encode())).decode().strip()
        page = frame.format(wrapped)
        at = page.index(wrapped)
        # Compressed data ends by itself, so the stretch can take in a word from the line after it.
        assert any(a == at and at + len(wrapped) <= b <= at + len(wrapped) + 10 for a, b, _ in find_secrets(page)[1])


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lzma.compress])
def test_secrets_in_large_compressed_data(monkeypatch, pack):
    monkeypatch.setattr(secret_scan, "MAX_LAYER_BYTES", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    for before in (10, 990, 2500, 4900):
        text = ("é " * 3000)[:before] + " password=notarealone99 " + "b " * 1500  # made up for the test
        packed = base64.b64encode(pack(text.encode())).decode()
        assert find_secrets(f"see {packed} end")[1:] == ([(4, 4 + len(packed), "assign")], 0, 0)


def test_mix_meets_its_targets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("five words in every text").alias("text"),
                                    F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit("en").alias("lang"), F.lit("t").alias("topic"))
    even = spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, target double")
    used = {r["source"]: r["n"] for r in mix_sources(docs, targets={"source": even}).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert used["small"] == 2000 and abs(used["large"] - 2000) < 120


def test_page_text_without_its_frame():
    page = ("<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One <b>bold</b>\n word<p>Two<div class='comments'>No</div></article><footer>End</footer>")
    assert [text for _, text, noise, main in page_blocks(page) if main and not noise] == ["A & B", "One bold word", "Two"]


def test_importance_decides_inside_and_outside_articles(spark):
    def page(k):
        return (f"<body><article class='teaser'>Teaser {k}</article><div class='story'><p>Body text number {k}</p></div>"
                f"<main><p>Article {k}</p><div class='box'>Read our terms</div></main></body>")

    # Copies of one page count once, so they don't make its branches look repeated.
    pages = [(k, "http://a.example/", page(min(k, 12))) for k in range(60)]
    texts = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {k: "Teaser {0}\nBody text number {0}\nArticle {0}".format(min(k, 12)) for k in range(60)}


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div id='page' class='no-sidebar'", "form id='search'"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_do_not_cut_the_whole_page(wrapper, element):
    page = (f"<body><{wrapper}><nav>Menu</nav><{element}><p>The long text of this page</p></{element}><div class='sidebar'>Other</div>"
            f"</{wrapper.split()[0]}><div class='menu'><a>One link after the other, and more of them</a></div></body>")
    assert [text for _, text, noise, _ in page_blocks(page) if not noise] == ["The long text of this page"]
