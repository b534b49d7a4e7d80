"""Removal of lines that many documents share, with DataFrame functions only.

Line hashes are range-partitioned together with their document and sorted by
hash, document and position, so every partition streams through its keys one
after the other and even a line found in a third of all documents is spread over
many tasks. The outcome travels as a compressed bitmap of dropped lines for each
document, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\x0c\r"
# A line that makes up one part in this many of all lines is too common for one task.
HOT_LINES = 1000


def text_lines(text: str = "text") -> Column:
    """Lines of a text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n")


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each long line: document, position, and two hashes of the line without outer white space and letter case."""
    lines = (docs.select("doc_id", F.posexplode(text_lines()).alias("position", "line"))
             .where(F.char_length(F.btrim("line", F.lit(WHITE))) >= min_chars))
    bare = F.btrim("line", F.lit(WHITE))
    # lower() is quicker, and the same for text without other letters.
    key = F.when(F.octet_length("line") == F.char_length("line"), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return lines.select("doc_id", "position", F.xxhash64(key).alias("line_hash"), F.hash(key).alias("line_check"))


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each document that loses lines, the bitmap of those lines.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the largest ``doc_id`` that holds it. The bitmap is a
    map from a block of 64 lines to the bits of its dropped lines; blocks and
    documents without a dropped line are left out.
    """
    keys = materialize(_line_keys(docs, min_chars), "line-keys")
    ordered = (keys.repartitionByRange("line_hash", "line_check", "doc_id", "position")
               .sortWithinPartitions("line_hash", "line_check", "doc_id", "position"))
    # First occurrence in each document, then documents for each line: both reduce sorted runs before they are sent on.
    holders = ordered.groupBy("line_hash", "line_check", "doc_id").agg(F.count(F.lit(1)).alias("times"))
    frequent = (holders.groupBy("line_hash", "line_check")
                .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("times").alias("times"), F.max("doc_id").alias("last_doc"))
                .where(F.col("n_docs") >= min_docs))
    frequent = materialize(frequent, "frequent-lines")
    # At most HOT_LINES lines can each make up that part of all rows, so these are sent to the keys.
    hot = F.col("times") * HOT_LINES >= keys.count()
    line = ["line_hash", "line_check"]
    very_common = F.broadcast(frequent.where(hot))
    shared = (keys.join(very_common, line).select("doc_id", "position", "last_doc")
              .union(keys.join(very_common, line, "left_anti").join(frequent.where(~hot), line).select("doc_id", "position", "last_doc")))
    dropped = shared.where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    bit = F.expr("shiftleft(1L, cast(position % 64 as int))")
    return (dropped.groupBy("doc_id", F.expr("cast(position div 64 as int)").alias("block")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped_lines")))


def without_dropped_lines(lines: Column, bitmap: Column) -> Column:
    """The lines whose bit is not set; a null bitmap keeps all."""
    def stays(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(bitmap, F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return bits.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) == 0
    return F.when(bitmap.isNull(), lines).otherwise(F.filter(lines, stays))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``, the text without lines that many documents share.

    White space at a line's ends and the case of A-Z make no difference. All
    lines equal to a shared line go, except in the largest ``doc_id`` holding it.
    A null or empty text counts as one empty line and stays empty. Rows without
    ``doc_id`` count together as one document below all others. Rows that repeat a
    ``doc_id`` count as one document and lose the lines at the same positions. Other
    columns pass through; columns named like the new ones are replaced. An empty
    table gives no rows.
    """
    docs = docs.drop("n_lines", "n_dropped", "kept_text", "dropped_lines")
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_docs).withColumnRenamed("doc_id", "bitmap_doc")
    joined = docs.join(bitmaps, docs.doc_id.eqNullSafe(bitmaps.bitmap_doc), "left").drop("bitmap_doc")
    kept = without_dropped_lines(text_lines(), F.col("dropped_lines"))
    return (joined.withColumn("n_lines", F.size(text_lines()).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.aggregate(F.map_values("dropped_lines"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b)), F.lit(0).cast("long")))
            .withColumn("kept_text", F.when(F.col("dropped_lines").isNull(), F.coalesce(F.col("text").cast("string"), F.lit(""))).otherwise(F.array_join(kept, "\n")))
            .drop("dropped_lines"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once lines found in five or more documents are dropped, as a digest of the kept text."""
    cleaned = drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def clean_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; a document left without any text goes."""
    cleaned = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("kept_text", F.lit(WHITE)) == "")
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = cleaned.where(~emptied).withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
