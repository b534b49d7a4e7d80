"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from deliveryaudit.llm import collocations as module
from deliveryaudit.llm.collocations import collocations

SCHEMA = "text string, lang string"


def _expected(rows, least, top, absorbed=80, longest=4):
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts, n = Counter(), 0
        for text, of in rows:
            if (of or "und") != lang:
                continue
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            inside = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if any(100 * b >= absorbed * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def _rows(seed):
    draw = random.Random(seed)
    words = ["The", "the", "new", "york", "Ünter", "ünter", "a b", "x", "y", "z"]
    fixed = ["new york city hall", "per se", "x y"]
    rows = []
    for _ in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 25))]
        rows.append(("".join(p + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for p in parts), draw.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), ("only", "fr"), (" \n.", "fr"), ("new york " * 3000, "en"), ("k" * 20000, "en")]


@pytest.mark.parametrize("least, top", [(5, 1000), (30, 1000), (5, 7)])
def test_equals_a_plain_count(spark, least, top):
    rows = _rows(least + top)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=least, top=top)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, least, top)


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    rows = _rows(1)
    monkeypatch.setattr(module, "_bitmap", lambda keys: b"\xff" * (module.FILTER_BITS // 8))
    assert sorted(tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), min_count=5).collect()) == _expected(rows, 5, 2000)


def test_odd_rows(spark, odd_documents):
    assert collocations(odd_documents.limit(0)).count() == 0
    got = {r["phrase"]: (r["a"], r["l"], r["r"]) for r in collocations(odd_documents, min_count=5).collect()}
    # A phrase inside itself is absorbed by the longest one.
    assert got["a a a a"] == (29997, 30000, 29998)
