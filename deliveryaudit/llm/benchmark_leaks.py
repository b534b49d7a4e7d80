"""Benchmark questions found in documents, also with other numbers and names, using DataFrame functions only.

Texts are turned into templates: words with a digit, units after a number and
names inside a sentence become typed placeholders. Five-word windows of the
templates are joined by hash. What the placeholders stand for is then compared:
in a re-parameterised question every value is replaced by one other value
throughout. Windows that are hardly more than placeholders say too little for that;
they are compared word for word, which still finds copies of questions made of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, join_same, materialize, read_table

WINDOW_WORDS = 5
# Share of a question's windows that a document has to hold.
LEAKED_SHARE = 0.5
# With fewer other words, a window counts by its own words instead of its template.
LEAST_PLAIN_WORDS = 3
UNITS = "mm|cm|m|km|in|ft|mi|mg|g|kg|lb|oz|ml|l|s|sec|min|h|hr|hours?|days?|weeks?|months?|years?|percent|%|usd|eur|dollars?|euros?|cents?"


def one_spaced(text: Column) -> Column:
    """The text with single spaces between words and none around it."""
    spaced = F.coalesce(text.cast("string"), F.lit(""))
    for white in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return F.btrim(F.regexp_replace(spaced, " {2,}", " "))


def words(text: Column) -> Column:
    return F.split(text, " ")


def template(text: Column) -> Column:
    """The text with typed placeholders, word for word, in lower case."""
    # Each pattern starts with a rare character, so that most positions fail at once.
    names = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L},;] .)\p{Ll}[\p{L}'-]*+", "<name>")
    numbers = F.regexp_replace(names, r"\d\S*+", "<number>")
    return F.lower(F.regexp_replace(numbers, rf"(?i)<number> (?:{UNITS})(?!\p{{L}})", "<number> <unit>"))


def _windows() -> Column:
    """Every window of the array ``plain`` as position and hash."""
    starts = F.sequence(F.lit(0), F.size("plain") - WINDOW_WORDS)
    cut = F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(F.array_join(F.slice("plain", i + 1, WINDOW_WORDS), " ")).alias("window")))
    return F.when(F.size("plain") >= WINDOW_WORDS, cut)


def _window_texts(plain: Column) -> Column:
    """Every window of a text with single spaces, as text."""
    # A match takes one word and looks ahead for the rest, so that windows overlap.
    return F.regexp_extract_all(plain, F.lit(rf"(?=([^ ]++(?: [^ ]++){{{WINDOW_WORDS - 1}}}))[^ ]++"), F.lit(1))


def _values(position: Column) -> Column:
    """What stands for the placeholders of a window, in order."""
    plain, raw = F.slice("plain", position + 1, WINDOW_WORDS), F.slice("raw", position + 1, WINDOW_WORDS)
    return F.transform(F.filter(F.arrays_zip(plain.alias("t"), raw.alias("r")), lambda x: x["t"].contains("<")), lambda x: x["r"])


def _told_by_template(values: Column) -> Column:
    return F.size(values) <= WINDOW_WORDS - LEAST_PLAIN_WORDS


def _matched_by(position: Column, window: Column, values: Column) -> Column:
    """The hash by which a window has to match: that of its template or of its own words."""
    own = F.xxhash64(F.lit("own"), F.lower(F.array_join(F.slice("raw", position + 1, WINDOW_WORDS), " ")))
    return F.when(_told_by_template(values), window).otherwise(own)


def _both_forms(texts: DataFrame, key: str) -> DataFrame:
    """A text's words as they are and as a template."""
    spaced = texts.select(key, one_spaced(F.col("text")).alias("text"))
    return spaced.select(key, words(F.col("text")).alias("raw"), words(template(F.col("text"))).alias("plain"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of ``benchmark`` (``item_id``, ``text``) that documents (``doc_id``, ``text``) contain.

    Returns ``doc_id``, ``item_id`` and ``share``, the part of the question's
    windows found in one document with consistent values, where that is at least
    half: of all windows, or of those that are told by their template. Null or blank texts and questions of fewer than five words match nothing;
    equal questions are all reported; rows that repeat a ``doc_id`` count as one
    document. Other columns are ignored, and an empty table gives no rows.
    """
    items = _both_forms(benchmark, "item_id").where(F.size("plain") >= WINDOW_WORDS)
    of_item = items.select("item_id", "raw", "plain", F.explode(_windows()).alias("w")).select(
        "item_id", "raw", F.col("w.position").alias("item_position"), F.col("w.window").alias("template"), _values(F.col("w.position")).alias("item_values"))
    of_item = of_item.select("item_id", "item_position", "template", "item_values", _matched_by(F.col("item_position"), F.col("template"), F.col("item_values")).alias("window"))
    # A window that a question repeats counts once, or repetitive texts would match in all combinations.
    of_item = materialize(of_item.dropDuplicates(["item_id", "window"]), "question-windows")

    # A question can have few windows, and its matching ones need not be in a row, so each window of a document is looked up.
    probes = (docs.select("doc_id", F.explode(_window_texts(template(one_spaced(F.col("text"))))).alias("window"))
              .select("doc_id", F.xxhash64("window").alias("template")))
    suspects = materialize(probes.join(of_item.select("template").distinct(), "template", "left_semi").select("doc_id").distinct(), "suspect-documents")

    found = (_both_forms(join_same(docs.select("doc_id", "text"), suspects, ["doc_id"], "left_semi"), "doc_id")
             .select("doc_id", "raw", "plain", F.explode(_windows()).alias("w"))
             .select("doc_id", "raw", F.col("w.position").alias("position"), F.col("w.window").alias("template"), _values(F.col("w.position")).alias("values"))
             .select("doc_id", "position", "values", _matched_by(F.col("position"), F.col("template"), F.col("values")).alias("window"))
             .join(of_item.drop("template"), "window"))
    # One copy of a question lies at one distance; within it a value always has the same replacement.
    found = materialize(found.withColumn("distance", F.col("position") - F.col("item_position")), "matched-windows")
    replaced = (found.select("doc_id", "item_id", "distance", F.explode(F.arrays_zip("item_values", "values")).alias("slot"))
                .groupBy("doc_id", "item_id", "distance", F.col("slot.item_values").alias("value"))
                .agg((F.min("slot.values") != F.max("slot.values")).alias("mixed"))
                .where("mixed").select("doc_id", "item_id", "distance").distinct())
    matched = (join_same(found, replaced, ["doc_id", "item_id", "distance"], "left_anti")
               .select("doc_id", "item_id", "item_position", _told_by_template(F.col("item_values")).alias("told")).distinct()
               .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("told").alias("n_told")))
    totals = of_item.groupBy("item_id").agg(F.countDistinct("item_position").alias("total"), F.count_if(_told_by_template(F.col("item_values"))).alias("total_told"))
    share = F.greatest(F.col("n") / F.col("total"), F.try_divide("n_told", "total_told"))
    return (join_same(matched, totals, ["item_id"]).withColumn("share", share)
            .where(F.col("share") >= LEAKED_SHARE).select("doc_id", "item_id", "share"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark questions it contains and whether it is contaminated."""
    docs = documents(spark, tables_dir)
    leaks = (benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("largest_share")))
    return join_same(docs.select("doc_id"), leaks, ["doc_id"], "left").withColumn("contaminated", F.col("item_ids").isNotNull())


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    leaked = benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return join_same(docs, leaked, ["doc_id"], "left_anti")
