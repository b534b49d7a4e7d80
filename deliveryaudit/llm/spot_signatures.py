"""Document fingerprints from spots: chains of content words that follow a common word.

Articles, prepositions and the like are spread evenly over running text and rare in
menus and link lists. The content words after each of them form a chain, and
the set of a text's chains is its fingerprint. Two texts are as alike as their sets:
the chains they share, divided by all chains of both.

Similar sets have similar sizes. A search therefore deals the sets into partitions by
length, whose bounds grow so that a partner can only be in the same partition or
in one beside it, and prunes pairs that can't reach the wanted likeness before it
counts what they share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, materialize

# Common words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
           "au avec dans de du en est et la le les par pas pour que qui sur un une "
           "al con del el es las los no para por se su una y")
CHAIN_WORDS = 2
# Bits of a chain's hash, which a fingerprint spells in hexadecimal digits.
HASH_BITS = 48
NO_ID = -2**63


def spots(text: Column, anchors: str = ANCHORS, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted hashes of the text's chains. The start of a text counts as a common word; a text without words has none."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " ")
    # Each piece runs from the end of some common words to the next ones.
    pieces = F.split(words, rf"(?:(?<![^ ])(?:{'|'.join(anchors.split())})(?: |$))++")
    pieces = F.filter(F.transform(pieces, lambda x: F.trim(x)), lambda x: x != "")

    def chains(found: Column) -> Column:
        return F.transform(found, lambda _, i: F.xxhash64(F.substring_index(F.array_join(F.slice(found, i + 1, chain_words), " "), " ", chain_words)).bitwiseAND(2**HASH_BITS - 1))

    # A transform over one element names the pieces, so that they are made once.
    return F.sort_array(F.array_distinct(F.transform(F.array(pieces), chains)[0]))


def fingerprint(spots: Column) -> Column:
    """The set of chains as text."""
    return F.array_join(F.transform(spots, lambda x: F.lower(F.hex(x))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def similar_texts(queries: DataFrame, docs: DataFrame, percent: int = 80) -> DataFrame:
    """For each text of ``queries``, all texts of ``docs`` whose fingerprints are at least ``percent`` per cent alike.

    Both need ``doc_id`` and ``text``. Returns ``query_id``, ``doc_id`` and ``likeness``, each
    pair once; a text finds itself too. Null and wordless texts find nothing and
    are not found, neither are rows without ``doc_id``. Rows that repeat a ``doc_id`` give
    the likeness of the most similar ones. Other columns are ignored.
    """
    def signed(table: DataFrame, name: str) -> DataFrame:
        sets = table.where("doc_id is not null").select(F.col("doc_id").cast("long").alias(name), spots(F.col("text").cast("string")).alias(f"{name}_spots"))
        n = F.size(f"{name}_spots")
        return (sets.where(n > 0).withColumn(f"{name}_size", n)
                .withColumn("part", F.floor(F.log(n) / math.log(100 / min(percent, 99)) + 1e-9).cast("int"))
                # Alike sets share one of their first chains, since too few are left after them.
                .withColumn("lead", F.slice(f"{name}_spots", 1, n - F.ceil(n * percent / 100 - 1e-9).cast("int") + 1)))

    left, right = signed(queries, "query_id"), signed(docs, "doc_id")
    asked = left.select("query_id", "query_id_size", F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"), "lead").withColumn("lead", F.explode("lead"))
    held = right.select("doc_id", "doc_id_size", "part", F.explode("lead").alias("lead"))
    small, large = F.least("query_id_size", "doc_id_size"), F.greatest("query_id_size", "doc_id_size")
    pairs = asked.join(held, ["part", "lead"]).where(100 * small >= percent * large).select("query_id", "doc_id").distinct()
    alike = likeness(F.col("query_id_spots"), F.col("doc_id_spots"))
    return (pairs.join(left.select("query_id", "query_id_spots"), "query_id").join(right.select("doc_id", "doc_id_spots"), "doc_id")
            .select("query_id", "doc_id", alike.alias("likeness")).where(F.col("likeness") >= percent / 100 - 1e-12)
            .groupBy("query_id", "doc_id").agg(F.max("likeness").alias("likeness")))


def _order(rows: DataFrame) -> DataFrame:
    """For each ``key``: the one before it in the whole table (the last one for the first), with its number of characters, and a hash that picks one of the key's texts."""
    keys = rows.groupBy("key").agg(F.max(F.char_length("text")).alias("n_chars"), F.min(F.xxhash64("text")).alias("chosen"))
    placed = materialize(keys.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "document-order")
    each = F.struct("key", "n_chars")
    ends = placed.groupBy("part").agg(F.max(each).alias("last"))
    # One row for each partition.
    before = ends.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max("last").over(Window.partitionBy(F.lit(0)))).alias("end_before"))
    previous = F.coalesce(F.lag(each).over(Window.partitionBy("part").orderBy("key")), F.col("end_before"))
    return placed.join(F.broadcast(before), "part").select("key", "chosen", previous.alias("previous"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """Each text beside an edited version and its successor's fingerprint, to see what a fingerprint withstands.

    The edited version ends with the first characters of the next document, by
    ascending ``doc_id``, in place of its own last quarter; the first follows the last.
    Returns ``doc_id``, ``text``, ``edited`` and ``next_spots``, one row per input row. A null text is
    empty. Rows without ``doc_id`` come first, as one document; rows that repeat a ``doc_id``
    count as one document in the order, with one of their texts.
    """
    # Both joins below take the same two columns, so that the texts are shuffled once.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    quarter = F.floor(F.col("previous.n_chars") / 4).cast("int")
    # The chosen hash is the smallest; asked this way, it doesn't become a key of the join.
    heads = (rows.join(_order(rows), "key").where(F.xxhash64("text") <= F.col("chosen"))
             .select(F.col("previous.key").alias("key"), F.substring("text", F.lit(1), quarter).alias("head"), spots(F.col("text")).alias("next_spots"))
             .dropDuplicates(["key"]))
    n = F.char_length("text")
    own = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - own), F.substring("head", F.lit(1), own))
    return rows.join(heads, "key").select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "text", edited.alias("edited"), "next_spots")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how alike it stays to an edited version and to the next document."""
    texts = edited_texts(documents(spark, tables_dir)).withColumns({"spots": spots(F.col("text")), "edited_spots": spots(F.col("edited"))})
    return texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
                        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
