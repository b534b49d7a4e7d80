"""Quality rules on repeated text: inside a document, and of its lines across the documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, materialize
from deliveryaudit.llm.words import Words, slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate in more than this many different documents of a host.
MAX_DOCS_A_LINE = 20
# A document is depleted if less than this share of its words is left without boilerplate.
LEAST_LEFT = 0.2
# Every text is held in two spellings, so fewer bytes than usual are worked on at once.
SLICE_BYTES = 1_000_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES) + ", copy long, lines array<struct<line:long,words:int>>"


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its text has the value more than once, and whether this is the first."""
    order = np.lexsort((value, text))
    new = np.ones(len(order), bool)
    new[1:] = (value[order][1:] != value[order][:-1]) | (text[order][1:] != text[order][:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(order)))
    many, first = np.zeros(len(order), bool), np.zeros(len(order), bool)
    many[order] = np.repeat(times > 1, times)
    first[order] = new
    return many, first


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for batch in batches:
        for part in slices(batch, size=SLICE_BYTES):
            words, lower = Words(part.column(2)), Words(part.column(2), lower=True)
            n, text, raw = part.num_rows, words.text_of_word(), words.raw
            letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(symbol[raw])])

            at = np.arange(max(0, len(words) - 2))
            at = at[at + 3 <= words.first[1:][text[at]]]
            again = at[_repeats(text[at], words.sequences().of(at, at + 3))[0]]
            covered = np.zeros(len(words), np.int64)
            for k in range(3):
                covered[again + k] = 1

            # Lines that have a word, by their first word and the one after their last.
            breaks = np.flatnonzero(raw == 10)
            line_of_word = np.searchsorted(breaks, words.start)
            opens = np.ones(len(words), bool)
            opens[1:] = (line_of_word[1:] != line_of_word[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(opens)
            end = np.append(begin[1:], len(words)).astype(np.int64)
            of, number = text[begin], line_of_word[begin]
            line_start = np.maximum(words.texts[of], np.concatenate([[0], breaks + 1])[number])
            line_end = np.minimum(words.texts[of + 1], np.append(breaks, len(raw))[number])
            exact = words.bytes.of(line_start, line_end)
            dup_lines = ~_repeats(of, exact)[1]

            # Each distinct line, spelled in lower case with single spaces.
            line = lower.sequences().of(begin, end)
            once = _repeats(of, line)[1]
            total = np.zeros(len(line), np.int64)
            owner, line_words = of, end - begin
            order = np.lexsort((line, owner))
            group = np.concatenate([[0], np.cumsum((line[order][1:] != line[order][:-1]) | (owner[order][1:] != owner[order][:-1]))]) if len(order) else order
            total[order] = np.bincount(group, line_words[order])[group] if len(order) else 0
            owner, line, total = owner[once], line[once], total[once]
            order = np.lexsort((line, owner))
            owner, line, total = owner[order], line[order], total[order]
            first = np.searchsorted(owner, np.arange(n + 1))

            def per_text(x: np.ndarray, of_row: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(of_row, x, minlength=n).astype(np.int64))

            yield pa.record_batch({
                "doc_id": part.column(0), "host": part.column(1), "n_words": pa.array(words.counts.astype(np.int64)),
                "word_chars": per_text(letters[words.end] - letters[words.start], text), "n_symbols": pa.array(symbols[words.texts[1:]] - symbols[words.texts[:-1]]),
                "n_dup_lines": per_text(dup_lines, of), "n_repeat_words": per_text(covered, text),
                "copy": pa.array(words.bytes.of(words.texts[:-1], words.texts[1:]).view(np.int64)),
                "lines": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(line.view(np.int64)), pa.array(total.astype(np.int32))], ["line", "words"]))})


def line_frequency_rules(docs: DataFrame, host: str = "source", max_docs: int = MAX_DOCS_A_LINE, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures of each text, and whether it is kept.

    A text fails by itself with fewer than 50 words, or with more than half of its
    words in three-word windows that it repeats. It is also rejected if it is
    depleted: less than ``least_left`` of its words remain without the lines that
    more than ``max_docs`` documents of its host share. Documents are told apart by
    a hash of their whole text, so that exact copies of one document count once and a
    text isn't boilerplate because it was copied.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``. Returns one
    row per input row. A null or empty text has zero words and fails. Null hosts are
    one host. Repeated rows are measured alike. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    measured = materialize(texts.mapInArrow(_measure, SCHEMA), "line-measures").withColumn("row", F.monotonically_increasing_id())
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), "copy", F.explode("lines").alias("l")).select("row", "host", "copy", "l.line", "l.words")
    frequent = (lines.groupBy("host", "line", "copy").agg(F.lit(1).alias("one"))
                .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") > max_docs))
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (measured.drop("lines", "copy").join(removed, "row", "left").fillna(0, ["boilerplate_words"])
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_left * F.col("n_words")))
            .select("doc_id", *MEASURES, "base_failed", "kept", "boilerplate_words"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return line_frequency_rules(documents(spark, tables_dir))
