"""Fingerprints against plain versions of the same chains and orders."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from deliveryaudit.llm import spot_signatures as module
from deliveryaudit.llm.spot_signatures import edited_texts, fingerprint, likeness, similar_texts, spots

SCHEMA = "doc_id long, text string"


def _chains(text, length=2):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    common, found = set(module.ANCHORS.split()), set()
    content = [(w, i == 0 or words[i - 1] in common) for i, w in enumerate(words) if w not in common]
    starts = [i for i, (_, after) in enumerate(content) if after or i == 0]
    for i in starts:
        found.add(tuple(w for w, _ in content[i:i + length]))
    return found


def _texts(seed, n=60):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(200)] + module.ANCHORS.split()[:22] * 6
    out = [" ".join(draw.choices(words, k=draw.randint(0, 120))) for _ in range(n)]
    for i in range(0, n, 3):  # near copies: some words changed
        copy = out[i].split()
        for _ in range(len(copy) // 30):
            copy[draw.randrange(len(copy))] = "changed"
        out.append(", ".join(copy).upper())
    return out + ["", None, "the of", "Ünï çödé, the Ünï çödé", "one"]


def test_spots_are_the_chains_after_common_words(spark):
    texts = _texts(1)
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).select("doc_id", F.size(spots(F.coalesce("text", F.lit("")))).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {i: len(_chains(t)) for i, t in enumerate(texts)}


def test_search_finds_every_alike_text(spark):
    texts = _texts(2)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    sets = [_chains(t) for t in texts]
    for percent in (50, 80, 100):
        got = {(r["query_id"], r["doc_id"]): round(r["likeness"], 9) for r in similar_texts(docs.where("doc_id % 2 = 0"), docs, percent).collect()}
        expected = {(a, b): round(len(x & y) / len(x | y), 9) for a, x in enumerate(sets) if a % 2 == 0 for b, y in enumerate(sets)
                    if x and y and 100 * len(x & y) >= percent * len(x | y)}
        assert got == expected and len(got) > len(texts) // 2


def test_edited_texts_follow_the_order_of_ids(spark):
    texts = _texts(3)
    ids = sorted(random.Random(4).sample(range(10**12), len(texts)))
    rows = list(zip(ids, texts))
    random.Random(5).shuffle(rows)
    got = {r["doc_id"]: (r["edited"], r["n"]) for r in edited_texts(spark.createDataFrame(rows, SCHEMA).repartition(7)).withColumn("n", F.size("next_spots")).collect()}
    expected = {}
    for i, doc_id in enumerate(ids):
        text, after = texts[i] or "", texts[(i + 1) % len(ids)] or ""
        own = len(text) // 4
        expected[doc_id] = (text[:len(text) - own] + after[:own], len(_chains(after)))
    assert got == expected


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "The cat and the dog"), (2, "The cat and the dog"), (3, "a bird"), (4, None), (5, "")]
    row = spark.createDataFrame(rows, SCHEMA).withColumn("s", spots(F.coalesce("text", F.lit(""))))
    prints = {r["doc_id"]: r["f"] for r in row.select("doc_id", fingerprint(F.col("s")).alias("f")).collect()}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5] == ""
    assert row.select(likeness(F.col("s"), F.col("s"))).distinct().collect() == [(1.0,)]


def test_odd_rows(spark, odd_documents):
    assert edited_texts(odd_documents).count() == odd_documents.count()
    assert edited_texts(odd_documents.limit(0)).count() == 0
    alone = edited_texts(odd_documents.where("doc_id = 4")).collect()[0]
    own = len(alone["text"]) // 4
    assert hashlib.sha256(alone["edited"].encode()).digest() == hashlib.sha256((alone["text"][:-own] + alone["text"][:own]).encode()).digest()
    assert similar_texts(odd_documents, odd_documents).where("query_id = 4").count() == 3  # with its copy and the text that says it twice
