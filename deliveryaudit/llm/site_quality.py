"""Document quality by a hierarchical empirical Bayes model over sites and their sections.

A naive Bayes classifier over words, word beginnings and word endings gives each
document its own evidence of being toxic or of low quality. Sites (``source``) and
their sections (``source`` with ``lang``) get a rate from the evidence of all their
documents; a rate resting on few documents is pulled toward the level above, up to
the corpus. The section's rate is the prior that the document's evidence updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, join_same, materialize, read_table
from deliveryaudit.llm.words import Words, mix, shingles, slices

# Labelled documents that the classifier learns from, at most.
TRAINING_DOCS = 20_000
# A feature counts if it is this telling (log odds) and this sure (log-likelihood ratio against
# no difference). Weak features are left out: naive Bayes would add them up over a long text.
TELLING, SURE = 4.0, 12.0
# It also has to turn up in this share of the label's documents, which rules out wording that only copies share.
COMMON = 0.02
# Documents' worth of trust in the level above.
PRIOR_DOCS = 50.0
LABELS = ("toxic", "low_quality")


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of each text, repeats included, and the text each belongs to.

    A word gives itself, its first four and five bytes and its last three; how
    much of a text repeats the word before gives one more.
    """
    words = Words(column, lower=True)
    text = words.text_of_word()
    starts = [words.hash,
              words.bytes.of(words.start, np.minimum(words.end, words.start + 4)) ^ np.uint64(4),
              words.bytes.of(words.start, np.minimum(words.end, words.start + 5)) ^ np.uint64(5),
              words.bytes.of(np.maximum(words.start, words.end - 3), words.end) ^ np.uint64(3)]
    again = np.zeros(len(words), np.int64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    share = np.ceil(10 * np.bincount(text, again, minlength=len(column)) / np.maximum(words.counts, 1)).astype(np.uint64)
    return np.concatenate([*starts, mix(share + np.uint64(77))]), np.concatenate([text] * len(starts) + [np.arange(len(column))])


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of five words, which copies of a document mostly share."""
    for batch in batches:
        for part in slices(batch):
            hashes, of = shingles(Words(part.column(0), lower=True), 5)
            family = np.zeros(part.num_rows, np.uint64)
            first = np.searchsorted(of, np.arange(part.num_rows + 1))
            full = np.flatnonzero(np.diff(first))
            if len(full):
                family[full] = np.minimum.reduceat(hashes, first[:-1][full])
            yield pa.record_batch([*part.columns, pa.array(family.view(np.int64))], names=["text", *LABELS, "family"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, by label, summed up for each slice; feature 0 counts all documents."""
    for batch in batches:
        for part in slices(batch):
            feature, of = features(part.column(0))
            feature, of = np.concatenate([feature, np.zeros(part.num_rows, np.uint64)]), np.concatenate([of, np.arange(part.num_rows)])
            order = np.lexsort((of, feature))
            feature, of = feature[order], of[order]
            new = np.ones(len(feature), bool)
            new[1:] = (feature[1:] != feature[:-1]) | (of[1:] != of[:-1])
            feature, of = feature[new], of[new]
            first = np.flatnonzero(np.concatenate([[True], feature[1:] != feature[:-1]]))
            flags = [np.asarray(part.column(1 + k).fill_null(-1))[of] for k in range(2)]
            yield pa.record_batch({"feature": pa.array(feature[first].view(np.int64)),
                                   **{f"c{2 * k + v}": pa.array(np.add.reduceat((flags[k] == v).astype(np.int64), first)) for k in range(2) for v in (0, 1)}})


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the telling features, and their log odds for both labels; feature 0 has the odds of the labels themselves.

    Learns from at most ``training_docs`` labelled documents, drawn by a hash of
    their id. A telling feature turns up in a fixed share of a label's documents,
    so their number doesn't grow with the corpus.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("long").alias("toxic"), (1 - F.col("quality").cast("long")).alias("low_quality"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", *LABELS)
    # Copies of one document are one piece of evidence.
    rows = (rows.mapInArrow(_families, "text string, toxic long, low_quality long, family long")
            .dropDuplicates(["family", *LABELS]).select("text", *LABELS))
    counted = materialize(rows.mapInArrow(_count_features, "feature long, c0 long, c1 long, c2 long, c3 long")
                          .groupBy("feature").agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(4))), "feature-counts")
    total = counted.where("feature = 0").first()
    if total is None:
        return np.zeros(1, np.uint64), np.zeros((2, 1))
    odds = []
    for k in range(2):
        no, yes = F.col(f"c{2 * k}") + 0.5, F.col(f"c{2 * k + 1}") + 0.5
        n_no, n_yes = total[f"c{2 * k}"] + 1.0, total[f"c{2 * k + 1}"] + 1.0
        share, usual = yes / (yes + no), n_yes / (n_yes + n_no)
        found = F.log(yes / n_yes) - F.log(no / n_no)
        sure = yes * F.log(share / usual) + no * F.log((1 - share) / (1 - usual))
        telling = (F.abs(found) >= TELLING) & (sure >= SURE) & (yes >= COMMON * n_yes)
        odds.append(F.when(F.col("feature") == 0, F.lit(float(np.log(n_yes / n_no)))).when(telling, found).otherwise(0.0).alias(LABELS[k]))
    table = counted.select("feature", *odds).where("feature = 0 or toxic <> 0 or low_quality <> 0").toPandas()
    hashes = table.feature.to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table[list(LABELS)].to_numpy().T[:, order]


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, odds = model
        # Few features are in the model, so most are ruled out by their top bits.
        known = np.zeros(1 << 20, bool)
        known[(hashes >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            for part in slices(batch):
                feature, of = features(part.column(part.schema.get_field_index("text")))
                maybe = known[(feature >> np.uint64(44)).astype(np.int64)]
                feature, of = feature[maybe], of[maybe]
                at = np.minimum(np.searchsorted(hashes, feature), len(hashes) - 1)
                hit = np.unique(of[hashes[at] == feature] * len(hashes) + at[hashes[at] == feature])
                out = {name: part.column(part.schema.get_field_index(name)) for name in ("doc_id", "site", "section")}
                for k, label in enumerate(LABELS):
                    total = odds[k, 0] + np.bincount(hit // len(hashes), odds[k, hit % len(hashes)], minlength=part.num_rows)
                    out[f"p_{label}"] = pa.array(1 / (1 + np.exp(-np.clip(total, -12, 12))))
                yield pa.record_batch(out)
    return run


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Probability that each document should be rejected as toxic or of low quality.

    ``docs`` needs ``doc_id``, ``text`` and the two columns named for site and
    section; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Returns
    one row per input row: ``doc_id``, ``site``, ``section``, ``p_toxic``,
    ``p_low_quality`` (the document's own evidence), ``site_rate``,
    ``section_rate``, ``p_reject`` and ``kept``. A null label is not learned from,
    null sites and sections form a group of their own, and a null or empty text has
    only its section's rate. Without labels everything is kept.
    """
    model = train(docs, labels, training_docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(site).cast("string").alias("site"),
                        F.col(section).cast("string").alias("section"), F.col("text").cast("string").alias("text"))
    scored = materialize(texts.mapInArrow(_score(model), "doc_id long, site string, section string, p_toxic double, p_low_quality double"), "document-evidence")
    evidence = 1 - (1 - F.col("p_toxic")) * (1 - F.col("p_low_quality"))
    sections = scored.groupBy("site", "section").agg(F.sum(evidence).alias("bad"), F.count(F.lit(1)).alias("n"))
    sites = sections.groupBy("site").agg(F.sum("bad").alias("site_bad"), F.sum("n").alias("site_n"))
    corpus = sites.agg((F.sum("site_bad") / F.sum("site_n")).alias("corpus_rate"))
    rates = (join_same(sections, sites, ["site"]).join(F.broadcast(corpus))
             .withColumn("site_rate", (F.col("site_bad") + PRIOR_DOCS * F.col("corpus_rate")) / (F.col("site_n") + PRIOR_DOCS))
             .withColumn("section_rate", (F.col("bad") + PRIOR_DOCS * F.col("site_rate")) / (F.col("n") + PRIOR_DOCS))
             .select("site", "section", "corpus_rate", "site_rate", "section_rate"))
    joined = join_same(scored, rates, ["site", "section"])
    reject = _logit(evidence) + _logit(F.col("section_rate")) - _logit(F.col("corpus_rate"))
    return (joined.withColumn("p_reject", 1 / (1 + F.exp(-reject)))
            .select("doc_id", "site", "section", "p_toxic", "p_low_quality", "site_rate", "section_rate", "p_reject", (F.col("p_reject") < 0.5).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, learned from the ``labels`` table."""
    return site_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    rejected = site_quality(docs, read_table(spark, tables_dir, "labels")).where("not kept").select("doc_id").distinct()
    return join_same(docs, rejected, ["doc_id"], "left_anti")
