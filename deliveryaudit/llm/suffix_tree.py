"""Scores of texts by a probabilistic suffix tree over words and the letters of words.

Each word is predicted from the up to three words before it. The tree's symbols are
the text's edge, the common words, and the endings of rare words; a context reaches no
further than a rare word. Contexts are counted by Spark and stay in a table, which grows with
the corpus. A context is kept if its next-symbol distribution diverges enough from
that of the context one word shorter, and a word is scored in the longest kept
context, smoothed by the shorter ones.

Without a context, a word keeps its share of uses less a discount, and what the
discounts free goes to words as a second tree spells them. That tree's symbols are
the bytes of a word and its end, and its contexts the up to seven symbols before,
from the word's beginning at most. Contexts that make up a fixed share of all
positions are candidates, so this tree has a bound that doesn't depend on the corpus.
It learns from each distinct word once.

Texts are only ever split into words. Each block of documents fetches the scores of
its own distinct words and contexts, so common ones cost one row a block, not one a use.
Blocks are scored in a few turns, and what a turn shuffled is removed before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, materialize
from deliveryaudit.llm.words import Words, slices, text_bytes
from deliveryaudit.session import brief_shuffles

DEPTH = 7
# Longer contexts of letters are counted only behind a common one of this length.
FIRST_DEPTH = 5
# Distinct words that a task counts or scores at once.
WORDS_AT_ONCE = 150_000
# Texts whose words and contexts a task sums up before it sends them on, and those whose words are hashed at once.
TEXT_BYTES = 16_000_000
PIECE_BYTES = 250_000
# Share of all positions a context needs: at most 50,000 contexts of each length.
LEAST_SHARE = 2e-5
# Information a context has to add, in nats a position of the whole corpus.
LEAST_GAIN = 1e-6
# Observations' worth of trust in the shorter context.
SMOOTHING = 2.0
BLOCK_BYTES = 8_000_000
# Blocks are scored in so many turns, which bounds the disk that their shuffles take.
TURNS = 3
# A bitmap tells which contexts may be kept; it has this many bits at most, 16 MB.
MOST_BITS = 1 << 27
# Share of all words a common word makes up: at most 10,000 words.
COMMON_SHARE = 1e-4
# The same for the last two bytes of rare words: at most 1,000 endings. All others are one more.
ENDING_SHARE = 1e-3
# Words before a word that can be its context; with the word, four symbols of 16 bits.
WORDS_BEFORE = 3
# Uses a context of words needs, and the information it has to add, in nats for each next symbol it lists.
LEAST_USES = 5
LEAST_GAIN_A_SYMBOL = 2.0
EDGE, OTHER, FIRST_ENDING = 1, 2, 3
MARK = " "  # begins and ends a word; no word contains it


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order; sorting takes far less time than the hash table of ``np.unique`` where most values differ."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _place(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in ``values``, -1 for one that isn't there."""
    return np.asarray(pc.fill_null(pc.index_in(pa.array(wanted), pa.array(values)), -1))


class LowerWords:
    """The words of a column of texts as in ``Words``, in lower case. Hashing them piece by piece takes little memory."""

    def __init__(self, column: pa.Array):
        self.raw, _ = text_bytes(column)
        start, end, counts, hashes = [], [], [], []
        at = 0
        for piece in slices(pa.record_batch({"text": column}), size=PIECE_BYTES):
            words = Words(piece.column(0), lower=True)
            start.append(words.start + at)
            end.append(words.end + at)
            counts.append(words.counts)
            hashes.append(words.hash)
            at += len(words.raw)
        none = [np.zeros(0, np.int64)]
        self.start, self.end, self.counts = (np.concatenate(x or none) for x in (start, end, counts))
        self.hash = np.concatenate(hashes or [np.zeros(0, np.uint64)])

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The bytes of some of the words."""
        sizes = self.end[which] - self.start[which]
        offsets = np.append(0, np.cumsum(sizes))
        data = _LOWER[self.raw[np.arange(offsets[-1]) + np.repeat(self.start[which] - offsets[:-1], sizes)]]
        return pa.Array.from_buffers(pa.large_binary(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice, in lower case, with their uses in training texts."""
    for batch in batches:
        for part in slices(batch, size=TEXT_BYTES):
            words = LowerWords(part.column(0))
            coded = pa.array(words.hash).dictionary_encode()
            code, hashes = np.asarray(coded.indices), np.asarray(coded.dictionary)
            place = np.zeros(len(hashes), np.int64)
            place[code] = np.arange(len(code))
            trains = ~np.asarray(part.column(1).cast(pa.int8())).astype(bool)[words.text_of_word()]
            yield pa.record_batch({"word_hash": pa.array(hashes.view(np.int64)), "uses": pa.array(np.bincount(code, trains, minlength=len(hashes)).astype(np.int64)),
                                   "word": words.spelled(place)})


def _stretches(codes: np.ndarray, at: np.ndarray, since: np.ndarray, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the positions with so many symbols of their word before them, and these as one number, the nearest one lowest."""
    context = np.zeros(len(at), np.uint64)
    for length in range(lengths.stop):
        if length:
            deep = since >= length
            at, since = at[deep], since[deep]
            context = context[deep] | codes[at - length].astype(np.uint64) << np.uint64(8 * (length - 1))
        if length in lengths:
            yield at, context


def _with_next(context: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return context << np.uint64(8) | codes.astype(np.uint64)


def _symbols(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in a row, each between marks: symbols, positions to predict, symbols since the word's mark, and the word of each position."""
    codes = np.frombuffer(MARK.encode() + b" ".join(column.to_pylist()) + MARK.encode(), np.uint8)
    sizes = np.asarray(pc.binary_length(column), np.int64) + 1
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(1, len(codes)) if len(sizes) else np.zeros(0, np.int64)
    return codes, at, at - np.repeat(np.cumsum(sizes) - sizes, sizes), word


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= WORDS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _count_contexts(lengths: range, behind: np.ndarray | None = None):
    """Uses of every context with its next symbol in distinct words, summed up over many words.

    With ``behind``, only where one of these contexts of FIRST_DEPTH symbols stands before the next symbol.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            codes, at, since, _ = _symbols(table.column(0))
            if behind is not None:
                (deep, context), = _stretches(codes, at, since, range(FIRST_DEPTH, FIRST_DEPTH + 1))
                at = deep[_place(behind, context) >= 0]
                since = since[at - 1]
            for length, (here, context) in zip(lengths, _stretches(codes, at, since, lengths)):
                pairs, uses = np.unique(_with_next(context, codes[here]), return_counts=True)
                yield pa.record_batch({
                    "depth": pa.array(np.full(len(pairs), length, np.int32)), "context": pa.array((pairs >> np.uint64(8)).view(np.int64)),
                    "symbol": pa.array((pairs & np.uint64(0xFF)).astype(np.int32)), "uses": pa.array(uses.astype(np.int64))})
    return run


class SuffixTree:
    """Kept contexts with their next symbols, as sorted arrays for each depth."""

    def __init__(self, table):
        self.levels = []
        for depth in range(DEPTH + 1):
            rows = table[table.depth == depth]
            context = rows.context.to_numpy(np.int64).view(np.uint64)
            pair = _with_next(context, rows.symbol.to_numpy(np.int64))
            total = rows.total.to_numpy(float)
            states, first = np.unique(context, return_index=True)
            # The last value is for a pair that isn't there.
            self.levels.append((states, SMOOTHING / (total[first] + SMOOTHING), pair, np.append(rows.uses.to_numpy(float) / (total + SMOOTHING), 0)))

    def word_scores(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """log10 of the probability of each word, its end included."""
        codes, at, since, word = _symbols(column)
        p = np.full(len(at), 1 / 256)
        for (states, back_off, pairs, seen), (here, context) in zip(self.levels, _stretches(codes, at, since, range(DEPTH + 1))):
            state = _place(states, context)
            kept = state >= 0
            here = here[kept]
            p[here - 1] = seen[_place(pairs, _with_next(context[kept], codes[here]))] + back_off[state[kept]] * p[here - 1]
        return np.bincount(word, np.log10(p), minlength=len(column))


def learn(vocabulary: DataFrame) -> SuffixTree:
    """Build the tree from the distinct words (``word``) with ``uses`` in training."""
    def counted(lengths: range, behind: np.ndarray | None = None) -> DataFrame:
        return materialize(vocabulary.where("uses > 0").select("word").mapInArrow(_count_contexts(lengths, behind), "depth int, context long, symbol int, uses long")
                           .groupBy("depth", "context", "symbol").agg(F.sum("uses").alias("uses")), "context-counts")

    def common_in(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("depth", "context").agg(F.sum("uses").alias("total")).where(F.col("total") >= LEAST_SHARE * positions)
        return materialize(counts.join(totals, ["depth", "context"]), "common-contexts")

    short = counted(range(FIRST_DEPTH + 1))
    positions = short.where("depth = 0").agg(F.sum("uses")).first()[0] or 0
    common = common_in(short)
    # A context is at most as common as the shorter one in it.
    behind = common.where(F.col("depth") == FIRST_DEPTH).select("context").distinct().toPandas().context.to_numpy(np.int64).view(np.uint64)
    common = common.unionByName(common_in(counted(range(FIRST_DEPTH + 1, DEPTH + 1), behind)))
    above = common.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("shorter"), "symbol", (F.col("uses") / F.col("total")).alias("p_shorter"))
    gain = F.sum(F.col("uses") * F.log(F.col("uses") / F.col("total") / F.col("p_shorter")))
    shorter = F.expr("context & (shiftleft(1L, 8 * (depth - 1)) - 1)")
    diverging = common.where("depth > 0").withColumn("shorter", shorter).join(above, ["depth", "shorter", "symbol"]).groupBy("depth", "context").agg(gain.alias("gain")).where(F.col("gain") >= LEAST_GAIN * positions)
    kept = common.where("depth = 0").unionByName(common.join(diverging.select("depth", "context"), ["depth", "context"], "left_semi"))
    # Bounded by the shares above, whatever the size of the corpus.
    return SuffixTree(kept.select("depth", "context", "symbol", "uses", "total").toPandas())


def _discount(once: int, twice: int) -> float:
    """Part of a use that goes to what wasn't seen, as the rarest entries suggest."""
    return (once + 0.5) / (once + 2 * twice + 1)


class WordSymbols:
    """The symbols of texts: common words by their hash, rare ones by their ending.

    ``endings`` has the share of all words that rare words with each ending make up, and ``others`` that of all other rare words.
    """

    def __init__(self, common: np.ndarray, endings: dict[bytes, float], others: float):
        self.common = np.sort(common)
        shares = sorted((int.from_bytes(k, "big"), v) for k, v in endings.items())
        self.endings = np.array([k for k, _ in shares], np.int64)
        self.shares = np.array([0, 0, others, *(v for _, v in shares)])
        self.first_common = len(self.shares)

    def of(self, words: LowerWords) -> tuple[np.ndarray, np.ndarray]:
        """All texts in a row with an edge before, between and after them, and where each word stands."""
        place = np.arange(len(words)) + words.text_of_word() + 1
        symbols = np.full(len(words) + len(words.counts) + 1, EDGE, np.uint64)
        symbol = _place(self.common, words.hash).astype(np.int64)
        rare = np.flatnonzero(symbol < 0)
        symbol += self.first_common
        end = words.end[rare]
        last = words.raw[end - 1].astype(np.int64) + 256 * np.where(end - words.start[rare] > 1, words.raw[end - 2].astype(np.int64), 0)
        for shift in (1, 256):
            byte = last // shift % 256
            last += np.where((byte >= 65) & (byte <= 90), 32 * shift, 0)
        ending = _place(self.endings, last)
        symbol[rare] = np.where(ending >= 0, ending + FIRST_ENDING, OTHER)
        symbols[place] = symbol
        return symbols, place

    def contexts(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 0, the positions with such a context and the contexts: 16 bits a symbol, the nearest one lowest."""
        at = np.arange(1, len(symbols))
        context = np.zeros(len(at), np.uint64)
        yield at, context
        for length in range(1, WORDS_BEFORE + 1):
            if length > 1:
                further = symbols[at - length + 1] >= self.first_common
                at, context = at[further], context[further]
            context = context | symbols[at - length] << np.uint64(16 * (length - 1))
            yield at, context


def _followed(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return context << np.uint64(16) | symbol


def _count_word_contexts(known: WordSymbols):
    """Uses of each context of words with its next symbol in the texts of a slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=TEXT_BYTES):
                symbols, _ = known.of(LowerWords(part.column(0)))
                for at, context in known.contexts(symbols):
                    pairs, uses = np.unique(_followed(context, symbols[at]), return_counts=True)
                    yield pa.record_batch({"context": pa.array((pairs >> np.uint64(16)).view(np.int64)), "symbol": pa.array((pairs & np.uint64(0xFFFF)).astype(np.int32)),
                                           "uses": pa.array(uses.astype(np.int64))})
    return run


class Bitmap:
    """Tells of each context whether it may be kept: always right for kept ones, and seldom wrong for others as long as the bits suffice."""

    def __init__(self, contexts: DataFrame):
        # An odd number spreads contexts well.
        self.size = min(MOST_BITS, 32 * contexts.count()) + 1
        bit = F.col("context") % self.size + 1
        parts = contexts.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
        self.bits = np.zeros((self.size // 32768 + 1, 4096), np.uint8)
        for r in parts:
            self.bits[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
        self.bits = self.bits.ravel()

    def may_have(self, contexts: np.ndarray) -> np.ndarray:
        bit = contexts % np.uint64(self.size)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def word_contexts(texts: DataFrame, known: WordSymbols) -> tuple[DataFrame, Bitmap]:
    """The kept contexts of words in ``text``, by ``hash``, and a bitmap of them.

    A row with ``p`` is a context and its next symbol: the symbol's share of uses
    less the discount. A row with ``back_off`` is a context alone: the share that
    the discounts leave to the next shorter context.
    """
    counted = materialize(texts.select("text").mapInArrow(_count_word_contexts(known), "context long, symbol int, uses long")
                          .groupBy("context", "symbol").agg(F.sum("uses").alias("uses")), "word-contexts")
    rare = counted.where("context > 0").agg(F.count_if(F.col("uses") == 1), F.count_if(F.col("uses") == 2)).first()
    discount = _discount(*rare)
    # A context has at most one row for each symbol, so no group is large.
    context = Window.partitionBy("context")
    shares = materialize(counted.withColumn("total", F.sum("uses").over(context)).withColumn("symbols", F.count(F.lit(1)).over(context))
                         .where(F.col("total") >= LEAST_USES), "shares-in-word-contexts")
    shorter = F.lit(0).cast("long")
    for length in range(2, WORDS_BEFORE + 1):
        shorter = F.when(F.col("context") >= 1 << 16 * (length - 1), F.col("context").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))).otherwise(shorter)
    share = F.col("uses") / F.col("total")
    above = shares.where(F.col("context") < 1 << 16 * (WORDS_BEFORE - 1)).select(F.col("context").alias("shorter"), "symbol", share.alias("share_above"))
    kept = materialize(shares.where("context > 0").withColumn("shorter", shorter).join(above, ["shorter", "symbol"])
                       .select("context", "symbol", "uses", "total", "symbols", (F.col("uses") * F.log(share / F.col("share_above"))).alias("gain"))
                       .withColumn("gain", F.sum("gain").over(context)).where(F.col("gain") >= LEAST_GAIN_A_SYMBOL * F.col("symbols")), "kept-word-contexts")
    followed = F.shiftleft("context", 16).bitwiseOR(F.col("symbol").cast("long"))
    nothing = F.lit(None).cast("float")
    contexts = kept.select("context", "total", "symbols").distinct()
    return (kept.select(followed.alias("hash"), ((F.col("uses") - discount) / F.col("total")).cast("float").alias("p"), nothing.alias("back_off"))
            .union(contexts.select("context", nothing, (discount * F.col("symbols") / F.col("total")).cast("float")))), Bitmap(contexts)


def _score_words(tree: SuffixTree, total: int, distinct: int, discount: float):
    """Probability of each word without a context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            uses = np.asarray(table.column(1))
            p = 10 ** tree.word_scores(table.column(2))
            if total:
                p = (np.maximum(uses - discount, 0) + discount * distinct * p) / total
            yield from pa.table({"hash": table.column(0), "uses": table.column(1), "p": pa.array(np.log10(np.maximum(p, 1e-300)).astype(np.float32))}).to_batches()
    return run


def _wanted(known: WordSymbols, kept: Bitmap):
    """What a block has to look up: its words, its contexts that may be kept, and these with their next symbols."""
    def run(table: pa.Table) -> pa.Table:
        words = LowerWords(table["text"].combine_chunks())
        symbols, _ = known.of(words)
        asked = [_distinct(words.hash)]
        for at, context in known.contexts(symbols):
            may = kept.may_have(context) & (context > 0)
            asked += [_distinct(context[may]), _distinct(_followed(context[may], symbols[at[may]]))]
        hashes = _distinct(np.concatenate(asked))
        return pa.table({"block": pa.array(np.full(len(hashes), table["block"][0].as_py(), np.int64)), "hash": pa.array(hashes.view(np.int64))})
    return run


class _Found:
    """Values by hash."""

    def __init__(self, table: pa.Table, *values: str):
        table = table.filter(pc.is_valid(table[values[0]]))
        self.hashes = np.asarray(table["hash"]).view(np.uint64)
        # The last value is for a hash that isn't there.
        self.values = [np.append(np.asarray(table[value]).astype(float), 0) for value in values]

    def get(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The values of each hash, 0 for one that isn't there."""
        k = _place(self.hashes, hashes)
        return [x[k] for x in self.values]


def _score_block(known: WordSymbols, kept: Bitmap, tokens: int, distinct: int, ends: int):
    """Sum up the scores of each text of a block from those of its words and contexts."""
    def base(count):
        return np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))

    p_end = (ends + 0.5) / (tokens + 1)

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        words = LowerWords(texts["text"].combine_chunks())
        of, n = words.text_of_word(), texts.num_rows
        is_word = pc.is_valid(found["uses"])
        uses, alone = _Found(found.filter(is_word), "uses", "p").get(words.hash)
        contexts = found.filter(pc.invert(is_word))
        seen, back_off = _Found(contexts, "p"), _Found(contexts, "back_off")

        symbols, place = known.of(words)
        common = symbols[place] >= known.first_common
        group = np.where(common, 1, known.shares[np.where(common, 0, symbols[place])])
        p = np.full(len(symbols), p_end)
        p[place] = (1 - p_end) * np.where(common, 10 ** alone, group)
        for at, context in known.contexts(symbols):
            may = kept.may_have(context)
            at, context = at[may], context[may]
            left, = back_off.get(context)
            at, context, left = at[left > 0], context[left > 0], left[left > 0]
            p[at] = seen.get(_followed(context, symbols[at]))[0] + left * p[at]
        score = np.log10(p)
        score[place] += np.where(common, 0, alone - np.log10(group))
        text_end = np.cumsum(words.counts + 1)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(words.counts.astype(np.int64) + 1),
            "n_known": pa.array(np.bincount(of, uses > 0, minlength=n).astype(np.int64) + (ends > 0)), "train_tokens": pa.array(np.full(n, tokens, np.int64)),
            "base_score": pa.array(np.bincount(of, base(uses), minlength=n) + base(ends)),
            "score": pa.array(np.bincount(of, score[place], minlength=n) + score[text_end])})
    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every text, learned from the rows where ``held_out`` is false.

    ``docs`` needs ``doc_id`` and ``text``; A-Z count as a-z. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` by
    smoothed word counts and ``score`` by the suffix tree. A null or empty text is
    an end alone. A null ``held_out`` counts as false. Repeated rows all count. An
    empty table gives no rows, and without training texts every symbol is equally
    likely.
    """
    with brief_shuffles(docs.sparkSession):
        return _score_texts(docs, held_out)


def _score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    vocabulary = materialize(texts.select("text", "held_out").mapInArrow(_count_words, "word_hash long, uses long, word binary")
                             .groupBy("word_hash", "word").agg(F.sum("uses").alias("uses")), "vocabulary")
    sizes = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if(~F.col("held_out")).alias("ends")).first()
    total, distinct, once, twice = (x or 0 for x in vocabulary.agg(F.sum("uses"), *(F.count_if(x) for x in (F.col("uses") > 0, F.col("uses") == 1, F.col("uses") == 2))).first())
    score_words = _score_words(learn(vocabulary), total, distinct, _discount(once, twice))
    # All bounded by their shares, whatever the size of the corpus.
    is_common = F.col("uses") >= max(COMMON_SHARE * total, 1)
    common = vocabulary.where(is_common).select("word_hash", "uses").toPandas()
    endings = (vocabulary.where(~is_common).groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("uses").alias("uses"))
               .where(F.col("uses") >= max(ENDING_SHARE * total, 1)).collect())
    shares = {bytes(r["ending"]): r["uses"] / total for r in endings}
    others = 1 - common.uses.sum() / max(total, 1) - sum(shares.values())
    known = WordSymbols(common.word_hash.to_numpy(np.int64).view(np.uint64), shares, max(others, 1 / (total + 1)))

    contexts, kept = word_contexts(texts.where("not held_out"), known)
    # What follows a context can be a context itself: such a hash has a row for each.
    answers = materialize(vocabulary.select("word_hash", "uses", "word").mapInArrow(score_words, "hash long, uses long, p float")
                          .unionByName(contexts, allowMissingColumns=True), "answers")
    blocks = max(1, -(-(sizes["bytes"] or 0) // BLOCK_BYTES))
    score = _score_block(known, kept, total + sizes["ends"], distinct + (sizes["ends"] > 0), sizes["ends"])
    scored = []
    for turn in range(min(TURNS, blocks)):
        blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("long")).where(F.col("block") % TURNS == turn)
        found = blocked.groupBy("block").applyInArrow(_wanted(known, kept), "block long, hash long").join(answers, "hash").select("block", "hash", "uses", "p", "back_off")
        scored.append(materialize(blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
            score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "text-scores"))
    return reduce(DataFrame.union, scored)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, a fifth of them held out from training by a checksum of their id."""
    return score_texts(documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
