"""Word sequences that belong together, mined for each language by the stripes pattern.

A stripe belongs to a prefix, a sequence of words, and counts which word follows it
how often. Tasks build the stripes of their texts and merge them word by word.
One table of merged stripes then gives everything a collocation is judged by: how
often a phrase occurs, how often its parts do, and the largest count among the
phrases one word longer.

Phrases grow by a word at a time. A phrase can only be frequent if it is without
its first word and without its last one, so a stripe counts just the words that
meet this, which keeps the rare bulk of long sequences out of the shuffle. Tasks
check it against a bitmap of fixed size; a wrong hit there costs time and changes
no count. A stripe lies in the table as one row for each following word, so that of a
very common prefix is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, materialize
from deliveryaudit.llm.words import Words, mix, sequences_of, slices, text_bytes

NO_LANGUAGE = "und"
PIECE_END = 10
# Bits of the bitmap that holds the frequent phrases of one length: 8 MB.
FILTER_BITS = 2**26
BUCKET_BITS = 2**15
# Tasks work on about this many bytes of text at once.
SLICE_BYTES = 500_000

# A-Z read as a-z, and everything that ends a piece as a line end.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[list(b".,;:!?\n\x0b\x0c\r")] = PIECE_END


class _Pieces:
    """The words of a column of texts by language, and the sequences of them that lie within a piece."""

    def __init__(self, text: pa.Array, lang: pa.Array):
        raw, offsets = text_bytes(text)
        column = pa.Array.from_buffers(pa.large_string(), len(text), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_READ[raw])])
        self.words = Words(column)
        named = lang.fill_null(NO_LANGUAGE).dictionary_encode()
        self.langs, codes = named.dictionary, np.asarray(named.indices)
        self.lang = codes[self.words.text_of_word()]
        salt = np.array([_salt(x.as_py()) for x in self.langs], np.uint64)
        self.salt = salt[self.lang] if len(salt) else np.zeros(0, np.uint64)
        ends = np.cumsum(self.words.raw == PIECE_END)
        # Grows with every piece and every text.
        self.piece = (ends[self.words.start] if len(self.words) else np.zeros(0, np.int64)) + self.words.text_of_word()
        self.sequences = self.words.sequences()

    def starts(self, length: int) -> np.ndarray:
        at = np.arange(max(0, len(self.words) - length + 1))
        return at[self.piece[at] == self.piece[at + length - 1]]

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """One number for each language and word sequence."""
        return mix(self.sequences.of(at, at + length) ^ self.salt[at])


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, and how often it occurs."""
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    return first, times


def _single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripe of the empty prefix: every word of a language and its count."""
    for batch in batches:
        for part in slices(batch, size=SLICE_BYTES):
            found = _Pieces(part.column(0), part.column(1))
            first, times = _grouped(found.keys(found.starts(1), 1))
            raw, start, end = found.words.raw, found.words.start, found.words.end
            yield pa.record_batch({
                "lang": found.langs.take(pa.array(found.lang[first])), "word": pa.array(found.words.hash[first].view(np.int64)),
                "text": pa.array([raw[start[i]:end[i]].tobytes().decode() for i in first], pa.string()), "times": pa.array(times)})


def _stripes(length: int, frequent):
    """Stripes of the prefixes that are one word shorter than ``length``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(frequent.value, np.uint8)

        def passes(keys: np.ndarray) -> np.ndarray:
            bit = keys % np.uint64(FILTER_BITS)
            return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                found = _Pieces(part.column(0), part.column(1))
                at = found.starts(length)
                at = at[passes(found.keys(at, length - 1))]
                at = at[passes(found.keys(at + 1, length - 1))]
                first, times = _grouped(found.keys(at, length))
                at = at[first]
                prefix = found.keys(at, length - 1)
                order = np.argsort(prefix, kind="stable")
                at, times, prefix = at[order], times[order], prefix[order]
                begin = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])) if len(at) else np.zeros(0, np.int64)
                words = found.words.hash.view(np.int64)
                lead = at[begin]
                follows = pa.StructArray.from_arrays([pa.array(words[at + length - 1]), pa.array(times)], ["word", "times"])
                yield pa.record_batch({
                    "lang": found.langs.take(pa.array(found.lang[lead])),
                    "prefix": pa.ListArray.from_arrays(pa.array(np.arange(len(lead) + 1, dtype=np.int32) * (length - 1)), pa.array(words[(lead[:, None] + np.arange(length - 1)).ravel()])),
                    "follows": pa.ListArray.from_arrays(pa.array(np.append(begin, len(at)).astype(np.int32)), follows)})
    return run


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers by which tasks know the phrases; only frequent ones need them."""
    for batch in batches:
        words = batch.column(1)
        end = np.cumsum(np.asarray(words.value_lengths(), np.int64))
        begin = np.concatenate([[0], end[:-1]]).astype(np.int64) if len(end) else end
        salt = np.array([_salt(x) for x in batch.column(0).to_pylist()], np.uint64)
        keys = mix(sequences_of(np.asarray(words.flatten()).view(np.uint64)).of(begin, end) ^ salt)
        yield pa.record_batch({"key": pa.array(keys.view(np.int64))})


def _bitmap(phrases: DataFrame) -> bytes:
    """A bit for every phrase; the same size however many there are."""
    keys = phrases.select("lang", "words").mapInArrow(_phrase_keys, "key long")
    place = F.col("key").bitwiseAND(FILTER_BITS - 1) + 1
    filled = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    out = bytearray(FILTER_BITS // 8)
    for row in filled.collect():
        at = (row["bucket"] - 1) * BUCKET_BITS // 8
        out[at:at + BUCKET_BITS // 8] = row["bits"]
    return bytes(out)


def merged_stripes(docs: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of up to ``longest`` words with their counts, and the text of each frequent word.

    The first table has ``lang``, ``words`` (a hash for each word) and ``times``. One row for
    each language with an empty ``words`` has the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    singles = texts.mapInArrow(_single_words, "lang string, word long, text string, times long").groupBy("lang", "word", "text").agg(F.sum("times").alias("times"))
    singles = materialize(singles, "word-counts")
    totals = singles.groupBy("lang").agg(F.sum("times").alias("times")).select("lang", F.array().cast("array<long>").alias("words"), "times")
    known = singles.where(F.col("times") >= min_count).select("lang", F.array("word").alias("words"), "times")
    levels = [known]
    for length in range(2, longest + 1):
        frequent = spark.sparkContext.broadcast(_bitmap(known))
        stripes = texts.mapInArrow(_stripes(length, frequent), "lang string, prefix array<long>, follows array<struct<word:long,times:long>>")
        entries = stripes.select("lang", "prefix", F.inline("follows"))
        known = (entries.groupBy("lang", F.concat("prefix", F.array("word")).alias("words")).agg(F.sum("times").alias("times"))
                 .where(F.col("times") >= min_count))
        known = materialize(known, f"stripes-{length}")
        levels.append(known)
    counts = totals
    for level in levels:
        counts = counts.unionByName(level)
    return counts, singles.where(F.col("times") >= min_count).select("lang", "word", "text")


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose parts occur mostly together.

    ``docs`` needs ``text`` and ``lang``. A-Z count as a-z, and phrases don't reach
    over ``. , ; : ! ?`` or line ends. A phrase with ``a`` occurrences, cut into parts
    with ``l`` and ``r``, scores 2,000,000 a / (l + r), rounded down; its weakest cut
    counts. A phrase is dropped if a longer one around it has at least
    ``absorbed_percent`` of its occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties go to the larger ``a``,
    then to the phrase that comes first in byte order. A null text is empty, a
    null language is ``und``, repeated rows count each time, and a table without
    frequent phrases gives no rows. Words are told apart by 64-bit hashes.
    """
    def exact(column):
        return F.col(column).cast("decimal(20,0)")

    counts, texts = merged_stripes(docs, min_count, longest)
    counts = materialize(counts, "phrase-counts")
    size = F.size("words")
    phrases = counts.where(size > 1).withColumnRenamed("times", "a")
    # The best counts of phrases one word longer decide; still longer ones can't have more.
    longer = phrases.where(size > 2).select("lang", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "a")
    most = longer.groupBy("lang", "words").agg(F.max("a").alias("absorbed"))
    free = phrases.join(most, ["lang", "words"], "left").where(F.col("absorbed").isNull() | (100 * exact("absorbed") < absorbed_percent * exact("a")))

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    part = [counts.where(size.between(1, longest - 1)).select("lang", F.col("words").alias(name), F.col("times").alias(times)) for name, times in (("first", "l"), ("rest", "r"))]
    cuts = cuts.join(part[0], ["lang", "first"]).join(part[1], ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("cast((2000000BD * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0))) as long)"))
    weakest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "words", "a", "cut.score", "cut.l", "cut.r")

    # Texts are looked up only for phrases that can still be in the result, ties at the end included.
    order = [F.col("score").desc(), F.col("a").desc()]
    best = weakest.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top).drop("place")
    spelled = (best.select("lang", "words", F.posexplode("words").alias("at", "word")).join(texts, ["lang", "word"])
               .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
               .select("lang", "words", F.array_join("parts.text", " ").alias("phrase")))
    ranked = best.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = counts.where(size == 0).select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the ``documents`` table."""
    return collocations(documents(spark, tables_dir))
