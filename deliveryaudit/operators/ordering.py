"""Exact "first n rows in key order" without a global sort in one task.

Rows are counted per coarse bucket of the leading sort column (e.g. the
minute of a timestamp); the small table of bucket counts finds the bucket that
holds the n-th row, only that bucket's rows are ranked exactly, and the n-th
key then becomes a literal row predicate. The result does not depend on file
listing or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.literals import value_lit


def _lt(c: Column, v) -> Column:
    """c sorts before v in ascending, nulls-first order."""
    if v is None:
        return F.lit(False)
    return c.isNull() | F.coalesce(c < value_lit(v), F.lit(False))


def _eq(c: Column, v) -> Column:
    if v is None:
        return c.isNull()
    return F.coalesce(c == value_lit(v), F.lit(False))


def key_at_most(order: Sequence[str], boundary) -> Column:
    """Lexicographic ``key <= boundary`` in ascending, nulls-first order."""
    cols = [F.col(c) for c in order]
    acc = _lt(cols[-1], boundary[-1]) | _eq(cols[-1], boundary[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(list(boundary)[:-1])):
        acc = _lt(c, v) | (_eq(c, v) & acc)
    return acc


# A boundary bucket with more rows than this is split by the next, finer
# bucket level before its rows are ranked in one task.
MAX_RANKED_ROWS = 2_000_000


def _boundary(df: DataFrame, bucket: Column, n: int):
    """(bucket value holding the n-th row, rows before it) or None when df has < n rows."""
    counts = df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(w))
    hit = cum.where(F.col("_cum") >= n).orderBy(F.col("_b").asc_nulls_first()).limit(1).collect()
    if not hit:
        return None
    return hit[0]["_b"], hit[0]["_cum"] - hit[0]["_n"], hit[0]["_n"]


def first_n_flag(df: DataFrame, n: int, order: Sequence[str], bucket: Column | Sequence[Column],
                 name: str) -> DataFrame:
    """Add boolean ``name``: true for the first ``n`` rows in ascending ``order``.

    ``bucket`` is one or more bucket expressions, coarse to fine, each
    non-decreasing in the sort order (e.g. the minute, then the exact
    timestamp). The boundary bucket of each level is narrowed by the next
    until it holds at most MAX_RANKED_ROWS rows; only those are ranked. With n
    or fewer rows every row is flagged.
    """
    order = list(order)
    levels = [bucket] if isinstance(bucket, Column) else list(bucket)
    rest, need = df, n
    for level in levels:
        found = _boundary(rest, level, need)
        if found is None:
            if rest is df:
                return df.withColumn(name, F.lit(True))
            raise ValueError("bucket levels must be non-decreasing in the sort order")
        value, before, size = found
        rest, need = rest.where(_eq(level, value)), need - before
        if size <= MAX_RANKED_ROWS:
            break
    rank_w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    kth = (rest.select(*order).withColumn("_r", F.row_number().over(rank_w))
           .where(F.col("_r") == need).drop("_r").collect()[0])
    return df.withColumn(name, key_at_most(order, [kth[c] for c in order]))
