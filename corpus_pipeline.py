"""From raw documents to a training mix: quality, repeated lines, near copies, benchmark leaks, source mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliveryaudit.llm.benchmark_leaks import drop_leaked_documents
from deliveryaudit.llm.line_repeats import clean_repeated_lines
from deliveryaudit.llm.near_copies import drop_near_copies
from deliveryaudit.llm.site_quality import keep_good_documents
from deliveryaudit.llm.source_mix import draw_mix
from deliveryaudit.llm.tables import documents, materialize

STAGES = [
    ("site quality", keep_good_documents),
    ("repeated lines", clean_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked_documents),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again by the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
