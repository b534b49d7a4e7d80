"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves with a codebook each; a pair of codes is a cell. The
inner product of an anchor with a row of a cell can't exceed the sum of two half
bounds: the half's product with the code, plus its length times the code's
radius. A heap visits the cells by that sum. A search asks for the best rows whose score
lies in a window, and stops once no cell left can hold a better one.

All rows are searched, in blocks: each task holds a block of rows with its own cells and
a block of anchors, and returns the few best rows of each window. The codebooks are
fitted on a sample of at most ``SAMPLE_ROWS`` rows; they only decide how much is visited,
never what is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import materialize, read_table

CODES = 12
SAMPLE_ROWS = 20_000
ROW_BLOCK, ANCHOR_BLOCK = 10_000, 2_000
# Sums of whole numbers below this are exact in double precision.
EXACT = 2.0**53
LONGEST = 2**63 - 1
FOUND = "anchor_id long, window int, row_id long, score long"


def fit_codes(sample: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of ``sample`` by k-means; fewer if it has fewer different rows."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)] if len(centres) else np.zeros((1, sample.shape[1]))
    for _ in range(rounds if len(sample) else 0):
        near = _nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        times = np.bincount(near, minlength=len(centres))
        centres = np.where(times[:, None] > 0, sums / np.maximum(times, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits count as the largest or smallest there."""
    if not rows.size or np.abs(rows).max() * np.abs(anchor).sum() < EXACT:
        return (rows @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    return np.array([min(max(sum(int(x) * y for x, y in zip(row, whole)), -LONGEST), LONGEST) for row in rows], np.int64)


def by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of a left and a right entry, largest sum first."""
    a, b = np.argsort(-left), np.argsort(-right)
    heap = [(-(left[a[0]] + right[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(left[a[i + 1]] + right[b[0]]), i + 1, 0))


class MultiIndex:
    """Rows in the cells of two codebooks, one for each half of a vector."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.cut = books[0].shape[1]
        halves = rows[:, :self.cut], rows[:, self.cut:]
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.books, self.radii = [], []
        for k, (half, book) in enumerate(zip(halves, books)):
            used, codes[k] = np.unique(codes[k], return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, codes[k], np.linalg.norm(half - book[used][codes[k]], axis=1))
            self.books.append(book[used])
            self.radii.append(radius)
        self.width = len(self.books[1])
        cell = (codes[0] * self.width + codes[1])[order]
        self.first = np.searchsorted(cell, np.arange(len(self.books[0]) * self.width + 1))

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same: bool, windows: list[tuple[int, int]], n: int) -> list[tuple[int, int, int]]:
        """The ``n`` best rows (window, id, score) for each window of scores, among those with the anchor's label or with another one."""
        middles, reach = [], []
        for half, book, radius in zip((anchor[:self.cut], anchor[self.cut:]), self.books, self.radii):
            middles.append(book @ half)
            # Rounding must not make a bound too small.
            reach.append(np.linalg.norm(half) * radius * (1 + 1e-9) + 1e-9 * np.abs(middles[-1]) + 1e-6)
        lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
        ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Cells are scored in growing batches.
        waiting, n_waiting, batch = [], 0, 64
        for bound, i, j in by_bound(middles[0] + reach[0], middles[1] + reach[1]):
            if n_waiting >= batch or bound < lowest:
                ids, found = self._scored(waiting, anchor_id, label, anchor, same, ids, found)
                waiting, n_waiting, batch = [], 0, 2 * batch
                if all(_settled(found, low, high, n, bound) for low, high in windows):
                    break
            cell = slice(*self.first[i * self.width + j:i * self.width + j + 2])
            if cell.start < cell.stop and middles[0][i] - reach[0][i] + middles[1][j] - reach[1][j] <= highest:
                waiting.append(cell)
                n_waiting += cell.stop - cell.start
        ids, found = self._scored(waiting, anchor_id, label, anchor, same, ids, found)
        out = []
        for k, (low, high) in enumerate(windows):
            inside = np.flatnonzero((found >= low) & (found <= high))
            if len(inside) > n:
                inside = inside[found[inside] >= np.partition(found[inside], -n)[-n]]
            best = inside[np.lexsort((ids[inside], -found[inside]))[:n]]
            out += [(k, int(ids[x]), int(found[x])) for x in best]
        return out

    def _scored(self, cells: list[slice], anchor_id: int, label: int, anchor: np.ndarray, same: bool, ids: np.ndarray, found: np.ndarray):
        at = np.concatenate([np.zeros(0, np.int64), *(np.arange(x.start, x.stop) for x in cells)])
        at = at[(self.labels[at] == label) == same]
        at = at[self.ids[at] != anchor_id]
        return np.concatenate([ids, self.ids[at]]), np.concatenate([found, scores(self.rows[at], anchor)])


def _settled(found: np.ndarray, low: int, high: int, n: int, bound: float) -> bool:
    """Whether rows that score at most ``bound`` can't change the best ``n`` of a window."""
    if bound < low:
        return True
    inside = found[(found >= low) & (found <= high)]
    return len(inside) >= n and np.partition(inside, -n)[-n] > bound


def _search(books: tuple[np.ndarray, np.ndarray], same: bool, n: int):
    size = books[0].shape[1] + books[1].shape[1]

    def run(table: pa.Table) -> pa.Table:
        vectors = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(-1, size)
        asks, ids, labels = (np.asarray(table[name]) for name in ("asks", "vec_id", "label"))
        out: list[tuple[int, int, int, int]] = []
        if asks.any() and not asks.all():
            index = MultiIndex(ids[~asks], labels[~asks], vectors[~asks], books)
            for k in np.flatnonzero(asks):
                windows = [(w["low"], w["high"]) for w in table["windows"][int(k)].as_py()]
                out += [(int(ids[k]), *x) for x in index.search(int(ids[k]), int(labels[k]), vectors[k], same, windows, n)]
        columns = zip(*out) if out else ([], [], [], [])
        return pa.table(dict(zip(("anchor_id", "window", "row_id", "score"), (pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))))))
    return run


def _best(rows: DataFrame, asked: DataFrame, blocks: tuple[int, int], books, same: bool, n: int) -> DataFrame:
    """The ``n`` best rows of every window of every asked anchor over all rows."""
    row_blocks, anchor_blocks = blocks
    every = [F.explode(F.sequence(F.lit(0), F.lit(k - 1))) for k in blocks]
    columns = ["vec_id", "label", "vector"]
    held = rows.select(F.pmod(F.xxhash64("vec_id"), row_blocks).cast("int").alias("row_block"), every[1].alias("anchor_block"), *columns, F.lit(False).alias("asks"))
    asking = asked.select(every[0].alias("row_block"), F.pmod(F.xxhash64("vec_id"), anchor_blocks).cast("int").alias("anchor_block"), *columns, F.lit(True).alias("asks"), "windows")
    found = asking.unionByName(held, allowMissingColumns=True).groupBy("row_block", "anchor_block").applyInArrow(_search(books, same, n), FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "row_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of other labels that score enough, but clearly less.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers as doubles. The
    score of a row is its inner product with the anchor; a negative has ``low_percent``
    to ``high_percent`` of the positive's. Ties go to the smaller ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a
    null in any of the three columns or in the vector take no part. Shorter vectors
    are filled with zeros. Rows that repeat a ``vec_id`` count once, with the smallest
    label and vector. Other columns are ignored, and an empty table gives no rows.
    """
    rows = (vectors.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
            .withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    rows = materialize(rows, "labelled-vectors")
    n, anchors, size = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    size = max(size or 0, 2)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()], np.float64).reshape(-1, size)
    books = fit_codes(sample[:, :size // 2]), fit_codes(sample[:, size // 2:])
    blocks = -(-n // ROW_BLOCK) or 1, -(-anchors // ANCHOR_BLOCK) or 1

    whole = F.array(F.struct(F.lit(-LONGEST).alias("low"), F.lit(LONGEST).alias("high")))
    asked = rows.where("is_anchor").withColumn("windows", whole)
    best = materialize(_best(rows, asked, blocks, books, True, positives).select("anchor_id", F.col("rank").alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score").cast("decimal(20,0)")
    limits = F.struct(F.ceil(low_percent * score / 100).cast("long").alias("low"), F.floor(high_percent * score / 100).cast("long").alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", limits.alias("limits")))).alias("all")).select("vec_id", F.col("all.limits").alias("windows"))
    found = _best(rows, rows.join(windows, "vec_id"), blocks, books, False, negatives)
    return (found.withColumn("place", F.col("window") + 1).join(best, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the ``embeddings`` table.

    Every seventh row gets the next label first, so that some labels are wrong, as in
    real collections. Components are scaled to whole numbers.
    """
    table = read_table(spark, tables_dir, "embeddings").where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    return hard_negatives(table.select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 50 == 0)
