"""Removal of passages that occur earlier in the corpus, by blocks cut where the content says.

Texts are cut into blocks at positions that
depend only on the words around them, so equal passages are cut alike wherever
they stand. A block is a stretch in which every window has the same anchor, the
smallest hash of six words inside the window.

Blocks are looked up by hash. One that occurs earlier is copied whole. Where blocks have the same anchor but
other surroundings, at the ends of a copied passage, their windows are looked up
one by one. Words covered by copied windows are removed.

A task sends each block once, however many copies it holds, so even a passage in a
third of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, join_same, materialize
from deliveryaudit.llm.words import Words, slices

ANCHOR_WORDS = 6
SPAN = "array<struct<start:int,words:int>>"
BLOCK_SCHEMA = "doc_id long, start int, words int, anchor long, block long, copied boolean"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    held = 1
    while 2 * held <= width:
        x = np.minimum(x[:-held], x[held:])
        held *= 2
    return x if held == width else np.minimum(x[:len(x) - (width - held)], x[width - held:])


def _window_starts(words: Words, length: int) -> np.ndarray:
    at = np.arange(max(0, len(words) - length + 1))
    return at[at + length <= words.first[1:][words.text_of_word()[at]]]


def _blocks(length: int):
    """Blocks of each text. Those that occur earlier within the same slice are marked as copied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column(1))
                at = _window_starts(words, length)
                if not len(at):
                    continue
                sequences = words.sequences()
                seeds = np.arange(len(words) - ANCHOR_WORDS + 1)
                anchors = sequences.of(seeds, seeds + ANCHOR_WORDS)
                bits = np.uint64(max(24, int(len(words)).bit_length()))
                # The place in the low bits makes the leftmost of equal anchors the smallest.
                places = _sliding_minimum((anchors >> bits << bits) | seeds.astype(np.uint64), length - ANCHOR_WORDS + 1)[at]
                places = (places & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                cut = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
                start, end = at[cut], at[np.concatenate([cut[1:], [len(at)]]) - 1] + length
                block, anchor = sequences.of(start, end), anchors[places[cut]]
                text = words.text_of_word()[start]
                ids = np.asarray(part.column(0).cast(pa.int64()).fill_null(np.iinfo(np.int64).min))[text]
                inside = start - words.first[text]
                order = np.lexsort((inside, ids, block))
                b, i, s = block[order], ids[order], inside[order]
                leads = np.concatenate([[True], b[1:] != b[:-1]])
                lead = np.flatnonzero(leads)[np.cumsum(leads) - 1]
                itself = (i == i[lead]) & (s == s[lead])
                copied = np.zeros(len(order), bool)
                copied[order] = ~itself
                send = np.ones(len(order), bool)
                send[order] = leads | ~itself
                yield pa.record_batch({
                    "doc_id": _take_ids(part.column(0), text), "start": pa.array(inside.astype(np.int32)), "words": pa.array((end - start).astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)), "block": pa.array(block.view(np.int64)), "copied": pa.array(copied)}).filter(pa.array(send))
    return run


def _take_ids(column: pa.Array, at: np.ndarray) -> pa.Array:
    return column.cast(pa.int64()).take(pa.array(at))


def _single_windows(length: int):
    """Hashes of the windows in the listed spans of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column(1))
                sequences = words.sequences()
                spans = part.column(2)
                of = np.repeat(np.arange(part.num_rows), np.asarray(spans.value_lengths().fill_null(0)))
                listed = spans.flatten()
                start, size = np.asarray(listed.field(0)).astype(np.int64), np.asarray(listed.field(1)).astype(np.int64) - length + 1
                each = np.repeat(np.arange(len(of)), size)
                inside = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + start[each]
                at = words.first[of[each]] + inside
                fits = at + length <= words.first[of[each] + 1]
                each, inside, at = each[fits], inside[fits], at[fits]
                yield pa.record_batch({"doc_id": _take_ids(part.column(0), of[each]), "start": pa.array(inside.astype(np.int32)),
                                       "window": pa.array(sequences.of(at, at + length).view(np.int64))})
    return run


def copied_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Spans of words (``doc_id``, ``spans`` of ``start`` and ``words``) whose windows all start earlier in the corpus too."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = materialize(texts.mapInArrow(_blocks(window_words), BLOCK_SCHEMA), "reference-blocks")

    def not_first(*key: str):
        occurrences = Window.partitionBy(*key).orderBy("doc_id", "start")
        return ~(F.col("doc_id").eqNullSafe(F.first("doc_id").over(occurrences)) & (F.col("start") == F.first("start").over(occurrences)))

    same_anchor = Window.partitionBy("anchor")
    looked_up = (blocks.where("not copied")
                 .withColumn("copied", not_first("anchor", "block"))
                 .withColumn("at_an_end", F.min("block").over(same_anchor) != F.max("block").over(same_anchor))
                 .where("copied or at_an_end").select("doc_id", "start", "words", "copied"))
    looked_up = materialize(looked_up, "looked-up-blocks")
    ends = looked_up.where("not copied").groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    windows = join_same(texts, ends, ["doc_id"]).select("doc_id", "text", "spans").mapInArrow(_single_windows(window_words), "doc_id long, start int, window long")
    single = windows.withColumn("copied", not_first("window")).where("copied").select("doc_id", "start", F.lit(window_words).alias("words"))
    copied = blocks.where("copied").select("doc_id", "start", "words").union(looked_up.where("copied").select("doc_id", "start", "words")).union(single)
    return copied.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": []}
            for text, spans in zip(part.column(1), part.column(2)):
                words = (text.as_py() or "").encode().split()
                kept = words
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, size = np.asarray(spans.values.field(0)), np.asarray(spans.values.field(1))
                    np.add.at(change, np.minimum(start, len(words)), 1)
                    np.add.at(change, np.minimum(start + size, len(words)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_text"].append(b" ".join(kept).decode())
            yield pa.record_batch({"doc_id": part.column(0), **{k: pa.array(v, pa.string() if k == "kept_text" else pa.int64()) for k, v in out.items()}})


def drop_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Each text without the words that a window of ``window_words`` words repeats from earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier place in the same document.
    Windows are judged on the texts as given. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words with
    single spaces. Null, empty and short texts lose nothing. A missing ``doc_id``
    comes before all others. Rows that repeat a ``doc_id`` are one document: equal
    ones don't count against each other. Other columns are ignored, and an empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = join_same(texts, copied_spans(docs, window_words), ["doc_id"], "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(_without_spans, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of 20 words or more stand only at their first place, as a digest."""
    cleaned = drop_repeated_passages(documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
