"""Preparing a corpus for training: language, copies, near copies, leaks, mix.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written
and read again before the next stage, so a lost executor repeats one stage at
most. ``folder`` holds the documents and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import exact_copies, language_id, leaks, mixing, near_copies
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

#: Share of the labelled documents that are kept from the language model to see how it scores text in languages it knows.
HELD_OUT = 0.25
#: Share of them that may score below the least score with which a document stays.
LOST = 0.005
#: What the mix adds to the documents.
MIX_COLUMNS = ["domain", "n_tokens", "epoch"]


def _row_id() -> Column:
    """An id made from text and doc_id, as a doc_id can be null or stand in several rows."""
    return F.concat_ws(":", F.md5(F.coalesce("text", F.lit(""))), F.col("doc_id").cast("string"))


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """A semi or anti join of the documents with the row ids in ``found``."""
    ids = found.select(F.col("doc_id").alias("_row_id")).distinct()
    return docs.withColumn("_row_id", _row_id()).join(ids, "_row_id", how).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    The least score is what nearly all held-out documents reach in their own
    language. With fewer than 1 / LOST of them there is no telling, and only
    texts without letters go. Without any label, all documents stay.
    """
    labelled = F.col("lang").isNotNull() & F.col("text").isNotNull()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "text"), F.lit(1_000_000)) < int(HELD_OUT * 1_000_000)
    network = language_id.train(docs.where(labelled & ~held_out))
    if network is None:
        return docs
    # Every text is read once; the held-out ones carry their language along.
    key = F.struct(_row_id().alias("row"), F.when(labelled & held_out, F.col("lang")).alias("lang"))
    found = materialize(language_id.identify(docs.select(key.alias("doc_id"), "text"), network), "document-languages")
    least = _least_score(found.where("doc_id.lang = lang_pred"))
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= least))
    return _joined(docs, kept.select(F.col("doc_id.row").alias("doc_id")), "left_semi")


def _least_score(right: DataFrame) -> float:
    """The score below which the share LOST of all scores lies; 0 if that is less than one score.

    Counts of scores in narrow steps tell in which step it lies; only that step is sorted.
    """
    step = F.floor(F.col("score") * 10_000)
    counts = right.groupBy(step.alias("step")).count().orderBy("step").collect()
    n = sum(r["count"] for r in counts)
    left = int(LOST * n)
    if n * LOST < 1:
        return 0.0
    for r in counts:
        if left < r["count"]:
            return right.where(step == r.step).orderBy("score").offset(left).first().score
        left -= r["count"]
    return 0.0


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text."""
    return exact_copies.without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near copies. Rows with a null doc_id are in no class and stay."""
    kept = near_copies.near_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = leaks.find_leaks(docs.withColumn("doc_id", _row_id()), read_table(spark, folder, "benchmark"))
    return _joined(docs, found, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the standard mix, once for each epoch that uses them, with MIX_COLUMNS.

    Rows with the same doc_id, null included, are used together if they share a leaf of the mix.
    Where the documents have a column of the same name as one of MIX_COLUMNS, the mix's gets the prefix "mix_".
    """
    keys = ["doc_id", *mixing.LEVELS]
    chosen = mixing.standard_mix(docs).select(*[F.col(k).alias(f"_{k}") for k in keys], "n_tokens", "epoch")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    for level in mixing.LEVELS:
        same &= F.coalesce(level, F.lit("")) == F.col(f"_{level}")
    own = {c: f"_own_{c}" for c in MIX_COLUMNS if c in docs.columns}
    rows = mixing.with_domain(docs.withColumnsRenamed(own)).join(chosen, same)
    return rows.select(
        *[F.col(own.get(c, c)).alias(c) for c in docs.columns],
        *[F.col(c).alias(f"mix_{c}" if c in own else c) for c in MIX_COLUMNS],
    )


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("benchmark leaks", without_leaks),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
