"""Mixing sources to target weights down a tree, such as domain, language, source.

Every node's token budget is divided among its children by weight. A child that
holds less than its share gives the rest to its siblings; only what a whole
branch cannot fill goes back up, because a node never gets more than its leaves
hold. Each leaf then repeats its documents for as many seeded epochs as fit and
fills the rest with the beginning of another one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
_CELL_ROWS = 10_000


def token_count(text: str = "text"):
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float, epochs: int) -> DataFrame:
    """Token budget of every leaf; ``leaves`` has one row per leaf with its ``tokens``."""
    spark = leaves.sparkSession
    given = F.broadcast(spark.createDataFrame([*weights.items(), ("", 1.0)], "path string, weight double"))
    leaves = leaves.withColumn("room", F.col("tokens") * float(epochs))
    total = leaves.agg(F.sum("room")).first()[0] or 0.0
    parents = None
    for depth in range(1, len(levels) + 1):
        own, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*own).agg(F.sum("room").alias("room")).withColumn("path", F.concat_ws("/", *own))
        nodes = nodes.join(given, "path", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0))).drop("path")
        if parents is None:
            nodes = nodes.withColumn("given", F.lit(min(float(budget), total)))
        else:
            nodes = nodes.join(parents, above)
        # Children in the order in which they run full as the level rises; the highest level reached is the right one.
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).asc_nulls_last(), levels[depth - 1])
        before = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("room")
        left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.when(left > 0, (F.col("given") - before) / left))
        share = F.col("weight") * F.coalesce(F.max("level").over(siblings), F.lit(0.0))
        parents = nodes.select(*own, F.least("room", share).alias("given"))
    return leaves.join(parents, list(levels)).select(*levels, "tokens", F.col("given").alias("budget"))


def mix_sources(docs: DataFrame, budget: float, weights: Mapping[str, float] | None = None, levels: Sequence[str] = LEVELS, epochs: int = 4, seed: int = 0) -> DataFrame:
    """The documents of a training mix: doc_id, the levels, n_tokens and epoch (0 for the first).

    ``budget`` is the mix's size in tokens. ``weights`` gives the weight among
    its siblings of a node named by its path ("prose/en"); others weigh 1. A
    leaf is used for at most ``epochs`` epochs. The last epoch of a leaf holds
    the longest beginning of a seeded order of its documents that fits, so no
    leaf exceeds its budget and each falls short by less than one document.

    A null level counts as ''. Rows with the same doc_id, null included, are
    one document with the sum of their tokens if they share a leaf. Documents
    without tokens are left out, as they cannot fill a budget. Other columns
    are ignored. An empty table gives an empty result.
    """
    levels = list(levels)
    rows = docs.select("doc_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in levels], token_count().alias("n_tokens"))
    rows = materialize(rows.groupBy("doc_id", *levels).agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0"), "tokens")
    leaves = materialize(rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")), "leaves")
    plan = budgets(leaves, levels, weights or {}, budget, epochs).join(leaves.drop("tokens"), levels)
    # A tiny excess keeps an exact multiple from losing a document to rounding.
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens") + 1e-6)
    plan = materialize(plan, "budgets").drop("budget", "tokens")
    placed = rows.join(plan, levels).withColumn("turn", F.xxhash64("doc_id", F.lit(seed), "whole"))
    # A leaf's seeded order is cut into cells, so that no task has to sort a large leaf.
    cells = F.ceil(F.col("documents") / _CELL_ROWS)
    placed = placed.withColumn("cell", F.floor((F.col("turn") / 2.0**64 + 0.5) * cells))
    sums = placed.groupBy(*levels, "cell").agg(F.sum("n_tokens").alias("held"))
    running = Window.partitionBy(*levels).orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("before", F.sum("held").over(running) - F.col("held")).drop("held")
    inner = Window.partitionBy(*levels, "cell").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = placed.join(sums, [*levels, "cell"]).withColumn("reached", F.col("before") + F.sum("n_tokens").over(inner))
    copies = F.col("whole") + F.when(F.col("reached") <= F.col("rest"), 1).otherwise(0)
    return taken.withColumn("copies", copies.cast("int")).where("copies > 0").select(
        "doc_id", *levels, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with a domain: tables (cells between bars) or prose."""
    return docs.withColumn("domain", F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose"))


#: Weights of the standard mix: mostly prose, half of it English.
STANDARD_WEIGHTS = {"prose": 9.0, "tables": 1.0, "prose/en": 3.0}
STANDARD_SHARE = 0.5  # of all tokens


def standard_mix(docs: DataFrame) -> DataFrame:
    """Half as many tokens as the documents hold, in the standard weights."""
    total = docs.agg(F.sum(token_count())).first()[0] or 0
    return mix_sources(with_domain(docs), total * STANDARD_SHARE, STANDARD_WEIGHTS)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The standard training mix of all documents."""
    return standard_mix(read_table(spark, folder, "documents"))
