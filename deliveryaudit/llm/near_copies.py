"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A document is the set of its distinct word shingles. Each register of its
signature keeps the smallest hash of the set under one permutation, compressed
to the number of leading zeros and ten mantissa bits. Bands of registers propose
candidates; the register agreement, corrected for chance collisions, estimates
their similarity, and the full sets decide.

Groups of copies may hold a large part of a corpus, so pairs are never listed:

1. documents with equal sets form one class, and only its smallest ``doc_id`` goes on;
2. within a band bucket every document is compared with the bucket's smallest one;
3. only buckets that still hold unconnected documents are searched in full, in
   tiles of bounded size that return just the links that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.components import components
from deliveryaudit.llm.tables import documents, join_same, materialize
from deliveryaudit.llm.words import Words, mix, shingles, slices

# Thirty bands of five registers miss a pair at similarity 0.8 about 7 times in a million.
BANDS, BAND_REGISTERS = 30, 5
REGISTERS = BANDS * BAND_REGISTERS
# Chance that two unrelated registers agree: same leading zeros (1/3) and same ten mantissa bits.
CHANCE = 1 / 3 / 1024
# Estimates are off by 0.033 at similarity 0.8; pairs five such errors below the limit are not confirmed.
SLACK = 0.17
# A tile holds about this many shingles and documents at most; its pairs take a matrix of the latter's square.
TILE_SHINGLES, TILE_DOCUMENTS = 1_000_000, 2_000

_rng = np.random.Generator(np.random.PCG64(23))
_ODD = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_XOR = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def distinct_shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in a column, text after text, and where each text's begin."""
    hashes, text = shingles(Words(column, lower=True), n)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(column) + 1))


def compress(smallest: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of 64-bit minima: six bits of leading zeros, ten of mantissa."""
    mantissa, exponent = np.frexp(smallest.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    return (zeros << np.uint16(10)) | np.minimum((mantissa - 0.5) * 2048, 1023).astype(np.int64).astype(np.uint16)


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = distinct_shingles(part.column(1), n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                registers = np.zeros((part.num_rows, REGISTERS), np.uint16)
                sums = np.zeros((2, part.num_rows), np.uint64)
                bands = np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    begin = first[:-1][full]
                    for i in range(REGISTERS):
                        registers[full, i] = compress(np.minimum.reduceat((hashes ^ _XOR[i]) * _ODD[i], begin))
                    for i in range(2):
                        sums[i, full] = np.add.reduceat(mix(hashes ^ _ODD[i]), begin)
                    for band in range(BANDS):
                        key = np.full(len(full), band + 1, np.uint64)
                        for i in range(band * BAND_REGISTERS, (band + 1) * BAND_REGISTERS):
                            key = mix(key ^ (registers[full, i].astype(np.uint64) + np.uint64(1 + (i << 20))))
                        bands[:, band] = key
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column(0).cast(pa.int64()), "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_a": pa.array(sums[0].view(np.int64)), "set_b": pa.array(sums[1].view(np.int64)),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))})
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = distinct_shingles(part.column(1), n)
                yield pa.record_batch({
                    "doc_id": part.column(0).cast(pa.int64()),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})
    return run


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sets by their registers, corrected for chance agreement."""
    agree = float(np.mean(a == b))
    return max(0.0, (agree - CHANCE) / (1 - CHANCE))


def _confirm(percent: int):
    """Keep the candidate pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a_id, b_id, a_reg, b_reg, a_set, b_set = batch.columns
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                if estimate(np.frombuffer(a_reg[i].as_py(), np.uint16), np.frombuffer(b_reg[i].as_py(), np.uint16)) < percent / 100 - SLACK:
                    continue
                a, b = np.frombuffer(a_set[i].as_py(), np.uint64), np.frombuffer(b_set[i].as_py(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(a) + len(b) - common)
            yield pa.record_batch({"a": a_id, "b": b_id}).filter(pa.array(keep))
    return run


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    codes = int(code[-1]) + 1 if len(code) else 0
    width = max(1, min(codes, 8_000_000 // (len(left) + len(right))))
    for low in range(0, codes, width):
        a, b = np.searchsorted(code, [low, low + width])
        held = np.zeros((len(left) + len(right), width), np.float32)
        held[owner[a:b], code[a:b] - low] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out


def _search_tile(percent: int):
    """Links between documents of a tile pair that belong to different components, one for each newly joined pair of components."""
    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"])
        ids, groups = np.asarray(table["doc_id"]), np.asarray(table["component"])
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            common = common_counts([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(x) for x in sets], np.float64)
            similar = 100 * common >= percent * (size[left][:, None] + size[right][None, :] - common)
            i, j = np.nonzero(similar & (groups[left][:, None] != groups[right][None, :]))
            if len(i):
                pairs = np.sort(np.stack([groups[left[i]], groups[right[j]]], 1), 1)
                _, one = np.unique(pairs, axis=0, return_index=True)
                root: dict[int, int] = {}

                def find(x: int) -> int:
                    while root.get(x, x) != x:
                        x = root[x]
                    return x

                for k in one:
                    a, b = find(int(pairs[k, 0])), find(int(pairs[k, 1]))
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        links.append((int(ids[left[i[k]]]), int(ids[right[j[k]]])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` per cent, directly or in a chain.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept`` (whether the row is that one).
    A-Z count as a-z. A text with fewer words than a shingle counts as one
    shingle. Null, empty and blank texts are linked with nothing. Rows with the
    same ``doc_id`` get the same group if their texts are similar; a row without
    ``doc_id`` never joins a group and is kept. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_signatures(shingle_words), SIGNATURE_SCHEMA), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id")), "set-classes")
    # One row for each distinct set, found again by its smallest id.
    firsts = (filled.join(classes.withColumnRenamed("first_id", "doc_id"), ["set_a", "set_b", "n_shingles", "doc_id"], "left_semi")
              .dropDuplicates(["doc_id", "set_a", "set_b"]))
    members = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("centre")).where("n > 1")
    members = materialize(members.join(buckets.select("band", "centre"), "band"), "band-members")

    wanted = members.select("doc_id").distinct()
    sets = materialize(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles binary")
                       .join(signed.select("doc_id", "registers").dropDuplicates(["doc_id"]), "doc_id").dropDuplicates(["doc_id"]), "shingle-sets")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("registers").alias(f"{name}_registers"), F.col("shingles").alias(f"{name}_shingles"))

    pairs = members.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                        .select("a", "b", "a_registers", "b_registers", "a_shingles", "b_shingles")
                        .mapInArrow(_confirm(percent), "a long, b long"), "links")
    joined = components(links)

    # Buckets that still hold several components are searched in full.
    placed = members.join(joined.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = materialize(placed, "placed-members")
    centres = placed.where("doc_id = centre").select("band", F.col("component").alias("centre_component"))
    open_buckets = (placed.groupBy("band")
                    .agg(F.ceil(F.greatest(F.sum("n_shingles") / TILE_SHINGLES, F.count(F.lit(1)) / TILE_DOCUMENTS)).cast("int").alias("tiles"), F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low <> high").select("band", "tiles"))
    open_members = (placed.join(open_buckets, "band").join(centres, "band")
                    .withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
                    .select("band", "tiles", "tile", "doc_id", "component", (F.col("component") != F.col("centre_component")).alias("apart")))
    every_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # Documents apart from the centre ask; all documents of the bucket answer.
    asked = (open_members.where("apart").select("band", F.col("tile").alias("ask_tile"), every_tile.alias("tile"), "doc_id", "component", F.lit(True).alias("asks"))
             .unionByName(open_members.select("band", every_tile.alias("ask_tile"), "tile", "doc_id", "component", F.lit(False).alias("asks"))))
    more = (asked.join(sets.select("doc_id", "shingles"), "doc_id")
            .groupBy("band", "ask_tile", "tile").applyInArrow(_search_tile(percent), "a long, b long"))
    groups = components(links.union(more)).withColumnRenamed("vertex", "first_id")

    found = (signed.join(classes, ["set_a", "set_b", "n_shingles"], "left").join(groups, "first_id", "left")
             .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))))
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on four-word shingles, at a similarity of 0.8."""
    return near_copies(documents(spark, tables_dir), shingle_words=4)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, on five-word shingles."""
    kept = near_copies(docs).where("kept").select("doc_id").distinct()
    return join_same(docs, kept, ["doc_id"], "left_semi")
