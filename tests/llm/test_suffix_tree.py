"""Document scores against a plain suffix tree over words."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deliveryaudit.llm import suffix_tree
from deliveryaudit.llm.suffix_tree import LEAST_GAIN_A_SYMBOL, LEAST_USES, WORDS_BEFORE, Bitmap, LowerWords, learn, score_texts
from deliveryaudit.llm.words import Words

END = "|"


def _texts(seed: int, n: int) -> list[str]:
    """Texts in which a word mostly decides the next one, and two words now and then the third."""
    draw = random.Random(seed)
    out = []
    for _ in range(n):
        words = ["start", "go"]
        for _ in range(draw.randint(5, 40)):
            after = sum(map(ord, "".join(words[-draw.choice([1, 1, 2]):])))
            words.append(f"w{after % 13}" if draw.random() < 0.8 else f"W{draw.randint(0, 30)}")
        out.append(" ".join(words))
    return out


def _discount(counts) -> float:
    once, twice = (sum(c == k for c in counts) for k in (1, 2))
    return (once + 0.5) / (once + 2 * twice + 1)


def _contexts(words: list[str]):
    """Every context of each word and of the end, shortest first; the text's edge is the furthest symbol."""
    line = [END, *words, END]
    for i in range(1, len(line)):
        yield line[i], [tuple(line[i - n:i]) for n in range(min(WORDS_BEFORE, i) + 1)]


def _plain_scores(spark, train: list[str], texts: list[str]) -> list[float]:
    uses = Counter(w for t in train for w in t.lower().split())
    spelled = learn(spark.createDataFrame([(w.encode(), n) for w, n in uses.items()], "word binary, uses long"))
    after = defaultdict(Counter)
    for text in train:
        for word, contexts in _contexts(text.lower().split()):
            for context in contexts:
                after[context][word] += 1
    total, d = sum(uses.values()), _discount(uses.values())
    d_after = _discount([n for context, x in after.items() if context for n in x.values()])

    def share(context, word):
        return after[context][word] / sum(after[context].values())

    kept = {c for c, x in after.items() if c and sum(x.values()) >= LEAST_USES
            and sum(n * math.log(share(c, w) / share(c[1:], w)) for w, n in x.items()) >= LEAST_GAIN_A_SYMBOL * len(x)}
    assert {len(c) for c in kept} >= {1, 2}
    p_end = (len(train) + 0.5) / (total + len(train) + 1)

    def p(word, contexts):
        if word == END:
            out = p_end
        else:
            unseen = 10 ** spelled.word_scores(pa.array([word.encode()]))[0]
            out = (1 - p_end) * (max(uses[word] - d, 0) + d * len(uses) * unseen) / total
        for c in contexts:
            if c in kept:
                n = sum(after[c].values())
                out = (max(after[c][word] - d_after, 0) + d_after * len(after[c]) * out) / n
        return out

    return [sum(math.log10(p(w, c)) for w, c in _contexts(t.lower().split())) for t in texts]


def _scores(spark, texts: list[str], first_held_out: int) -> list[float]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["score"] for r in score_texts(docs, F.col("doc_id") >= first_held_out).orderBy("doc_id").collect()]


def test_scores_equal_a_plain_tree_and_depend_on_word_order(spark):
    train, held_out = _texts(1, 120), [*_texts(2, 20), ""]
    shuffled = [" ".join(random.Random(3).sample(t.split(), len(t.split()))) for t in held_out]
    found = _scores(spark, train + held_out + shuffled, len(train))
    assert found == pytest.approx(_plain_scores(spark, train, train + held_out + shuffled), rel=1e-4)
    in_order, out_of_order = found[120:141], found[141:]
    assert sum(in_order) > sum(out_of_order) + 20


def test_texts_score_without_training(spark):
    assert all(math.isfinite(x) and x < 0 for x in _scores(spark, ["a b", "", "ß" * 300], 0))


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {x for x in files.mkString("\n").split("\n") if "shuffle_" in x}


def test_blocks_score_alike_in_several_turns_and_leave_no_shuffle_files(spark, monkeypatch):
    texts = _texts(4, 60)
    at_once = _scores(spark, texts, 50)
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 1000)
    before = _shuffle_files(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = score_texts(docs, F.col("doc_id") >= 50)
    until = time.time() + 10  # Spark removes them in the background
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert [r["score"] for r in sorted(scored.collect())] == pytest.approx(at_once, rel=1e-6)


def test_bitmap_knows_every_context(spark):
    kept = np.unique(np.random.default_rng(5).integers(1, 1 << 48, 3000))
    bitmap = Bitmap(spark.createDataFrame([(int(x),) for x in kept], "context long"))
    assert bitmap.may_have(kept.astype(np.uint64)).all()
    assert bitmap.may_have((kept + 1).astype(np.uint64)).mean() < 0.1
    assert not Bitmap(spark.createDataFrame([], "context long")).may_have(np.array([5, 7], np.uint64)).any()


def test_words_read_in_pieces_equal_those_read_at_once(spark, monkeypatch):
    texts = pa.array([None, "", "Ünï ONE", "two  Three", " \n", *_texts(6, 20), "last"])
    monkeypatch.setattr(suffix_tree, "PIECE_BYTES", 50)
    at_once, pieces = Words(texts, lower=True), LowerWords(texts)
    for name in ("start", "end", "counts", "hash"):
        assert (getattr(pieces, name) == getattr(at_once, name)).all()
    assert pieces.spelled(np.array([0, 1, 3, len(pieces) - 1])).to_pylist() == ["Ünï".encode(), b"one", b"three", b"last"]
    assert len(LowerWords(texts[:0])) == 0 and LowerWords(texts[:2]).spelled(np.zeros(0, np.int64)).to_pylist() == []
