"""Loading claims run by run: what each run changed, and snapshots that replace the history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators.loader import VERSION_ORDER
from remitflow.sources.tables import CLAIM_COLUMNS

DENIED_STATUSES = ("4", "Denied")

VERSION_TYPES = dict(zip(VERSION_ORDER, ["int", "timestamp_ntz", "string", "int", "bigint"], strict=True))

SNAPSHOT_COLUMNS = [*CLAIM_COLUMNS, *VERSION_ORDER]


def run_changes(store: DataFrame, files: DataFrame, records: DataFrame) -> DataFrame:
    """What each load run did to the stored claims, had the runs been loaded one after another.

    ``files`` are the accepted files and ``records`` their claim records, parsed
    once for all runs. Each claim gets a timeline of the version that every run
    left it with; a step from one version to the next is what that run added,
    replaced or changed. The totals after a run are running sums over the runs.
    """
    good = records.where("balance_ok").select(*SNAPSHOT_COLUMNS)
    versions = first_snapshot(store).unionByName(good).select(
        "Claim_ID", "load_run", F.struct(*CLAIM_COLUMNS).alias("claim"), F.struct(*VERSION_ORDER).alias("place")
    )
    # At most one row per claim and run is left before the timelines are built. The stored claim comes first.
    left = versions.groupBy("Claim_ID", "load_run").agg(F.max_by("claim", "place").alias("claim"))
    before = F.lag("claim").over(Window.partitionBy("Claim_ID").orderBy(F.col("load_run").asc_nulls_first()))
    steps = left.withColumn("before", before)

    def denied(claim: str) -> Column:
        return F.coalesce(F.col(f"{claim}.Status").isin(*DENIED_STATUSES), F.lit(False))

    def denied_balance(claim: str) -> Column:
        return F.when(denied(claim), F.coalesce(f"{claim}.Balance_Amount", F.lit(Decimal("0.00")))).otherwise(F.lit(Decimal("0.00")))

    known = F.col("before").isNotNull()
    moved = steps.groupBy("load_run").agg(
        F.count_if(~known).alias("n_added"), F.count_if(known).alias("n_replaced"),
        F.count_if(known & ~F.col("claim").eqNullSafe(F.col("before"))).alias("n_changed"),
        F.sum(denied("claim").cast("long") - denied("before").cast("long")).alias("more_denied"),
        F.sum(denied_balance("claim") - denied_balance("before")).alias("more_balance"),
    )
    read = records.groupBy("load_run").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(~F.col("balance_ok")).alias("n_rejected"))
    runs = files.groupBy(F.col("load_run").cast("int").alias("load_run")).agg(F.count(F.lit(1)).alias("n_files"))
    parts = runs.unionByName(read, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
    sums = parts.groupBy("load_run").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns if c != "load_run"])
    # One row per run, and one with the claims stored before the first.
    so_far = Window.orderBy(F.col("load_run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select(
        "load_run", "n_files", "n_records", "n_rejected", "n_added", "n_replaced", "n_changed",
        F.sum("n_added").over(so_far).alias("n_stored"), F.sum("more_denied").over(so_far).alias("n_denied"),
        F.sum("more_balance").over(so_far).cast("decimal(18,2)").alias("denied_balance"),
    ).where(F.col("load_run").isNotNull())


def first_snapshot(store: DataFrame) -> DataFrame:
    """Stored claims as a snapshot: they have no place in the load order, so any file version replaces them."""
    return store.select(*CLAIM_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in VERSION_TYPES.items()])


def fold_versions(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """A snapshot with the good claim records of more files folded in.

    Every claim keeps the place in load order of the version that won, so files
    may arrive in any order, in any number of runs, and more than once: a late
    file of an earlier load run still loses.
    """
    rows = snapshot.select(*SNAPSHOT_COLUMNS).unionByName(records.where("balance_ok").select(*SNAPSHOT_COLUMNS))
    last = F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), F.struct(*VERSION_ORDER))
    return rows.groupBy("Claim_ID").agg(last.alias("last")).select("Claim_ID", "last.*")
