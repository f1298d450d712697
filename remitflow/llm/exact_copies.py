"""Exact duplicates, with frequent texts settled apart from the rest.

A Misra-Gries pass over the text digests gives a short list that surely holds
every digest above a set share of all rows. Those are counted exactly and
their winners broadcast, so rows of a huge group of copies are never shuffled.
All other digests go through an ordinary aggregation and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

#: A digest with more than this share of all rows is frequent; there are at most 1 / share of them.
FREQUENT_SHARE = 0.001


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and text_sha256 of every row; a null text counts as empty."""
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def exact_copies(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document with the document of the same text that stays.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size,
    kept and text_sha256. Texts are equal when identical; null counts as empty.
    A null doc_id stays only where all rows of its text have one. Rows that
    repeat the winning doc_id are all marked as kept; :func:`without_copies`
    leaves one of them. Other columns are ignored; an empty table gives none.
    """
    rows = materialize(digests(docs), "digests")
    candidates = rows.freqItems(["text_sha256"], frequent_share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    totals = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    # The candidates are at most 1 / frequent_share digests, so both broadcasts have a fixed size bound.
    frequent = materialize(rows.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*totals), "frequent-digests")
    rare = rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
    settled = rows.join(F.broadcast(frequent), "text_sha256").unionByName(
        rare.join(rare.groupBy("text_sha256").agg(*totals), "text_sha256")
    )
    return settled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each text: that of the largest doc_id, with all its columns.

    Where rows repeat both text and doc_id, one of them stays.
    """
    key = ["_doc_id", "_sha256"]
    kept = exact_copies(docs).where("kept").groupBy("doc_id", "text_sha256").count().toDF(*key, "_rows")
    keyed = docs.withColumn("_key_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key_sha256") == F.col("_sha256"))
    single = keyed.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = keyed.join(kept.where("_rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "_key_sha256"])
    return single.unionByName(repeated).drop("_key_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies(read_table(spark, folder, "documents"))
