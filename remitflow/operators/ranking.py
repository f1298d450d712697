"""Exact row_number / rank / dense_rank without a single-partition window.

A plain ``Window.orderBy`` with no partitioning moves every row into one task,
and ``Window.partitionBy(key)`` puts a hot key (one payer holding a large share
of claims) into one task as well. This module ranks in three balanced steps:

1. Range-partition the rows on (keys, order values, tie-break). The range
   partitioner samples the composite key, so even a single heavy key or a
   heavily tied value is spread over many partitions.
2. Number the rows inside each (range partition, key) with ordinary window
   functions; every such group is at most one range partition in size.
3. Summarise each (partition, key) in one row (count, first and last value,
   local distinct count), compute the offsets of earlier partitions there, and
   repair tie groups that straddle a partition boundary. The summary has one
   row per partition and key, so it is tiny next to the data.

The result equals the plain window for every row, whatever the partitioning.
The locally numbered rows are written once to the checkpoint folder, so the
rows and their summary come from the same range bounds even if an executor is
lost and work is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize

# Largest k answered from per-partition candidates and a broadcast rank table.
TOP_K_CANDIDATE_LIMIT = 100_000

_PID = "__rank_pid"
_VAL = "__rank_val"

OrderSpec = Sequence[tuple[Column | str, bool]]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _sort(x: Column | str, descending: bool) -> Column:
    # Spark's defaults: ascending puts nulls first, descending puts them last.
    return _c(x).desc_nulls_last() if descending else _c(x).asc_nulls_first()


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def rank_rows(
    df: DataFrame,
    order: OrderSpec,
    tiebreak: OrderSpec = (),
    keys: Sequence[str] = (),
    row_number: str | None = "row_no",
    rank: str | None = None,
    dense_rank: str | None = None,
    count: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add exact ranking columns to ``df``.

    ``order`` lists (value, descending) pairs that define ties for rank and
    dense_rank; ``tiebreak`` extends the order for row_number only and should
    make it unique. ``keys`` are partition columns (null is its own key).
    ``count`` adds the number of rows of each key.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    order_sort = [_sort(v, d) for v, d in order]
    full_sort = order_sort + [_sort(v, d) for v, d in tiebreak]
    tie_value = F.struct(*[_c(v).alias(f"v{i}") for i, (v, _) in enumerate(order)])

    ranged = df.repartitionByRange(n_parts, *[F.col(k).asc_nulls_first() for k in keys], *full_sort)
    local = Window.partitionBy(_PID, *keys).orderBy(*full_sort)
    tie_local = Window.partitionBy(_PID, *keys).orderBy(*order_sort)
    numbered = (
        ranged.withColumn(_PID, F.spark_partition_id())
        .withColumn(_VAL, tie_value)
        .withColumn("__lrow", F.row_number().over(local))
        .withColumn("__lrank", F.rank().over(tie_local))
        .withColumn("__ldense", F.dense_rank().over(tie_local))
    )
    numbered = materialize(numbered, "ranking")

    summary = numbered.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(_VAL, "__lrow").alias("__first"),
        F.max_by(_VAL, "__lrow").alias("__last"),
        F.max("__ldense").alias("__nd"),
        F.max("__lrank").alias("__lastrank"),
    )
    by_pid = Window.partitionBy(*keys).orderBy(_PID)
    before = by_pid.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_pid.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_pid = F.lag(_PID).over(by_pid)
    shared = prev_pid.isNotNull() & F.col("__first").eqNullSafe(F.lag("__last").over(by_pid))
    summary = (
        summary.withColumn("__shared", shared)
        .withColumn("__row_off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .withColumn(
            "__dense_off",
            F.coalesce(F.sum("__nd").over(before), F.lit(0))
            - F.sum(F.col("__shared").cast("long")).over(upto),
        )
        .withColumn("__key_n", F.sum("__n").over(Window.partitionBy(*keys)))
    )
    # Where does each tie group start? The earliest partition holding a value
    # has it as its last value, so the minimum candidate is the true start.
    starts = summary.select(
        *keys, F.col("__last").alias("__v"), (F.col("__row_off") + F.col("__lastrank")).alias("__start")
    ).unionByName(
        summary.select(*keys, F.col("__first").alias("__v"), (F.col("__row_off") + F.lit(1)).alias("__start"))
    )
    group_start = starts.groupBy(*keys, "__v").agg(F.min("__start").alias("__first_rank"))
    summary = _null_safe_join(
        summary.withColumn("__v", F.col("__first")), group_start, keys + ["__v"]
    ).select(_PID, *keys, "__row_off", "__dense_off", "__first", "__first_rank", "__key_n")

    if not keys:
        # One row per range partition: bounded by the partition count.
        summary = F.broadcast(summary)
    out = _null_safe_join(numbered, summary, [_PID, *keys])
    in_first_group = F.col(_VAL).eqNullSafe(F.col("__first"))
    if row_number:
        out = out.withColumn(row_number, (F.col("__row_off") + F.col("__lrow")).cast("bigint"))
    if rank:
        out = out.withColumn(
            rank,
            F.when(in_first_group, F.col("__first_rank"))
            .otherwise(F.col("__row_off") + F.col("__lrank"))
            .cast("bigint"),
        )
    if dense_rank:
        out = out.withColumn(dense_rank, (F.col("__dense_off") + F.col("__ldense")).cast("bigint"))
    if count:
        out = out.withColumn(count, F.col("__key_n").cast("bigint"))
    return out.drop(
        _PID, _VAL, "__lrow", "__lrank", "__ldense", "__row_off", "__dense_off",
        "__first", "__first_rank", "__key_n",
    )


def top_k_with_ties(df: DataFrame, value: str, k: int, rank: str = "rank_no", descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` (ties share, next rank skips) is at most k.

    No task ever holds more than k candidate rows, however the values tie:

    1. Each partition keeps its k first rows by value (a per-partition limit
       before the final window), so at most partitions x k rows meet to fix
       the k-th value of the whole order.
    2. Every row at or before that value is kept by a parallel filter; a
       value tied by a third of all rows stays spread over its partitions.
    3. A row's rank is one plus the number of rows strictly before its value.
       Fewer than k rows are strictly before the k-th value, so the kept rows
       hold at most k + 1 distinct values; their counts are ranked in one
       small window and broadcast back.
    Nulls sort last in either direction; when the cut falls among them, every
    row is kept. Past ``TOP_K_CANDIDATE_LIMIT`` the candidates and the rank
    table would no longer be small, so a larger k takes the balanced ranking
    of all rows instead.
    """
    if k > TOP_K_CANDIDATE_LIMIT:
        # (is null, value) orders nulls last in both directions; nulls still tie.
        order = [(F.col(value).isNull(), False), (value, descending)]
        return rank_rows(df, order, row_number=None, rank=rank).where(F.col(rank) <= F.lit(k))
    sort = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    first_k = (
        df.select(value)
        .withColumn("__rn", F.row_number().over(Window.orderBy(sort)))
        .where(F.col("__rn") <= F.lit(k))
    )
    cut = first_k.where(F.col("__rn") == F.lit(k)).select(value).collect()
    if not cut or cut[0][0] is None:
        kept = df
    elif descending:
        kept = df.where(F.col(value) >= F.lit(cut[0][0]))
    else:
        kept = df.where(F.col(value) <= F.lit(cut[0][0]))
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(sort).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("bigint").alias(rank))
    return _null_safe_join(kept, F.broadcast(ranks), [value])


def row_numbers_with_key(
    df: DataFrame,
    order: OrderSpec,
    key: str,
    row_number: str,
    key_row_number: str,
    key_count: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Global row number and row number within ``key`` from one range pass.

    ``order`` must be total (no two rows equal on all of it), as row numbers
    then need no tie repair. The rows are range-partitioned on the order alone,
    so partition p holds one contiguous slice of the global order, and the
    rows of any one key inside p come after all its rows in earlier
    partitions. Each row's global number is its local number plus the sizes
    of earlier partitions; its number within the key is its local number
    within (partition, key) plus the key's rows in earlier partitions. A hot
    key is therefore spread over as many tasks as its slice of the order.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_sort = [_sort(v, d) for v, d in order]
    numbered = (
        df.repartitionByRange(n_parts, *full_sort)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn("__lrow", F.row_number().over(Window.partitionBy(_PID).orderBy(*full_sort)))
        .withColumn("__lkrow", F.row_number().over(Window.partitionBy(_PID, key).orderBy(*full_sort)))
    )
    numbered = materialize(numbered, "ranking")

    # One row per range partition: bounded by the partition count.
    per_part = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    per_part = per_part.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__row_off"),
    )
    by_key = Window.partitionBy(key).orderBy(_PID)
    per_key = numbered.groupBy(_PID, key).agg(F.count(F.lit(1)).alias("__kn"))
    per_key = per_key.select(
        _PID, key,
        F.coalesce(F.sum("__kn").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__key_off"
        ),
        F.sum("__kn").over(Window.partitionBy(key)).alias("__key_n"),
    )
    out = _null_safe_join(numbered.join(F.broadcast(per_part), _PID), per_key, [_PID, key])
    return out.withColumns({
        row_number: (F.col("__row_off") + F.col("__lrow")).cast("bigint"),
        key_row_number: (F.col("__key_off") + F.col("__lkrow")).cast("bigint"),
        key_count: F.col("__key_n").cast("bigint"),
    }).drop(_PID, "__lrow", "__lkrow", "__row_off", "__key_off", "__key_n")
