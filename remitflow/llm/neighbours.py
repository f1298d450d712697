"""Approximate nearest neighbours with a permutation index.

Some vectors, far apart, serve as pivots. A vector is represented by the order
in which it meets its nearest pivots, and is posted in the file of its first
one. Vectors that lie close together order the pivots alike, so a search
compares orders by their footrule distance and multiplies only vectors whose
order is near enough.

What is near enough is measured, not guessed: a bounded sample of vectors is
compared with every row by brute force, and the footrule distance and the
number of files are chosen so that they would have found the wanted share of
those neighbours. Data without any structure therefore cost more, not recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

NEIGHBOURS = 20
#: Pivots in a vector's order.
ORDER = 32
LEAST_PIVOTS, MOST_PIVOTS = 64, 1024
#: Vectors compared with all rows to fit the search.
SAMPLE = 200
#: Share of the sample's true neighbours that the fitted search must find.
WANTED = 0.97
#: Vectors and queries that one task holds or handles at most.
VECTORS_AT_ONCE = 50_000
QUERIES_AT_ONCE = 200_000
#: A pivot is no closer than this cosine to another one.
PIVOT_COSINE = 0.9


class Search(NamedTuple):
    """A fitted search: pivots, how far to look, and where each pivot's file lies."""

    pivots: np.ndarray
    radius: int  # half the footrule distance
    files: int  # a query looks into the files of so many of its first pivots
    starts: np.ndarray  # place of each file's first vector, if all files lay one after another
    counts: np.ndarray
    width: int  # vectors in a shard
    groups: int  # each shard's queries are dealt into so many groups


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared, one for each vec_id.

    Left out are rows with a null id, null or zero vectors, vectors with a null
    or non-finite component, and vectors of another length than most. Of rows
    that repeat an id, the one with the least vector stays.
    """
    numbers = F.col("embedding")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)).select("vec_id", "embedding")
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length.n if length else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of double numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    k = min(ORDER, len(pivots))
    near = vectors @ pivots.T
    found = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # Equal nearness is settled by the pivot's number, so that equal vectors have equal orders.
    found.sort(axis=1)
    places = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
    return np.take_along_axis(found, places, 1).astype(np.int16)


def pivot_files(orders: np.ndarray, n_pivots: int) -> np.ndarray:
    """For each pivot, its place in every vector's order; the length of an order where it is missing."""
    n, k = orders.shape
    files = np.full((n_pivots, n), k, np.uint8)
    files[orders, np.arange(n)[:, None]] = np.arange(k, dtype=np.uint8)
    return files


def half_footrule(files: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Half the footrule distance between one order and that of every vector in the files.

    A pivot missing from an order counts as standing right behind it. The two
    orders have equally long lists, so what moves back equals what moves up,
    and the files of the query's own pivots are enough.
    """
    places = np.arange(len(order), dtype=np.uint8)
    return np.maximum(files[order], places[:, None]).sum(0, dtype=np.int32) - int(places.sum(dtype=np.int64))


def _choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to n vectors of length one that are not close to one another."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = np.zeros((0, sample.shape[1]))
    for vector in sample:
        if len(chosen) < n and (not len(chosen) or (chosen @ vector).max() < PIVOT_COSINE):
            chosen = np.vstack([chosen, vector])
    # Neighbouring pivots get neighbouring numbers, so that their files share shards.
    chain, left = [0], set(range(1, len(chosen)))
    while left:
        rest = np.array(sorted(left))
        chain.append(int(rest[np.argmax(chosen[rest] @ chosen[chain[-1]])]))
        left.remove(chain[-1])
    return chosen[chain]


def _best(found: DataFrame, n: int) -> DataFrame:
    """The n nearest of each query with their rank. A limit by rank also works before the shuffle."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n)


_FOUND = "query_id long, vec_id long, score double"


def _nearest_rows(query: int, vector: np.ndarray, ids: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the n nearest of some vectors, the query's own id left out."""
    scores = (vectors * vector).sum(1)  # row by row in the same order, so equal vectors tie exactly
    scores[ids == query] = -np.inf
    if len(ids) > n:
        least = np.partition(scores, -n)[-n]
        kept = np.flatnonzero(scores >= least)
        kept = kept[np.lexsort((ids[kept], -scores[kept]))[:n]]
        ids, scores = ids[kept], scores[kept]
    real = scores > -np.inf
    return ids[real], scores[real]


def _compare_all(vectors: DataFrame, sample_ids: np.ndarray, sample: np.ndarray, n: int) -> DataFrame:
    """The true n nearest rows of each sampled vector, with their vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast((sample_ids, sample))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), _matrix(batch["embedding"])
            out = [(q, *_nearest_rows(q, v, ids, rows, n)) for q, v in zip(*shared.value, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out])),
                pa.array(np.concatenate([i for _, i, _ in out])),
                pa.array(np.concatenate([s for _, _, s in out])),
            ], ["query_id", "vec_id", "score"])

    return _best(vectors.mapInArrow(search, _FOUND), n).join(vectors, "vec_id")


def fit(vectors: DataFrame, n_queries: int, n: int = NEIGHBOURS) -> Search | None:
    """Choose pivots and fit how far a search has to look; None without vectors.

    Reads all rows; what reaches the driver is bounded by MOST_PIVOTS and SAMPLE.
    """
    total = vectors.count()
    if not total:
        return None
    wanted = min(max(int(total**0.5), LEAST_PIVOTS), MOST_PIVOTS)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * wanted).toArrow()
    pivots = _choose_pivots(_matrix(drawn["embedding"]), wanted)
    ids, sample = drawn["vec_id"].to_numpy()[-SAMPLE:], _matrix(drawn["embedding"])[-SAMPLE:]

    truth = _compare_all(vectors, ids, sample, n).select("query_id", "embedding").toArrow()
    radius, files = 0, 1
    if truth.num_rows:
        own = pivot_orders(sample, pivots)[np.argsort(ids)[np.searchsorted(np.sort(ids), truth["query_id"].to_numpy())]]
        theirs = pivot_orders(_matrix(truth["embedding"]), pivots)
        apart = np.array([half_footrule(pivot_files(b[None], len(pivots)), a)[0] for a, b in zip(own, theirs, strict=True)])
        # The nearest pivots are those of the order; a file further away than these means all files.
        place = np.where((own == theirs[:, :1]).any(1), (own == theirs[:, :1]).argmax(1) + 1, len(pivots))
        lost = 1 - WANTED
        radius = int(np.quantile(apart, 1 - lost * 0.8, method="higher"))
        files = int(np.quantile(place, 1 - lost * 0.2, method="higher"))

    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def first_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, counts = np.unique(pivot_orders(_matrix(batch["embedding"]), shared.value)[:, 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(counts)], ["pivot", "n"])

    counts = np.zeros(len(pivots), np.int64)
    for row in vectors.mapInArrow(first_pivots, "pivot int, n long").groupBy("pivot").agg(F.sum("n").alias("n")).collect():
        counts[row.pivot] = row.n
    width = -(-total // max(-(-total // VECTORS_AT_ONCE), 2 * parallel))
    return Search(pivots, radius, files, np.cumsum(counts) - counts, counts, width, -(-max(n_queries, 1) // QUERIES_AT_ONCE))


def _visited(search: Search, order: np.ndarray) -> np.ndarray:
    """The shards that hold the files of a query's first pivots."""
    pivots = np.flatnonzero(search.counts) if search.files > len(order) else order[: search.files]
    pivots = pivots[search.counts[pivots] > 0]
    first, last = search.starts[pivots] // search.width, (search.starts[pivots] + search.counts[pivots] - 1) // search.width
    return np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)] or [np.zeros(0, np.int64)]))


def _posted(vectors: DataFrame, queries: Column, search: Search) -> DataFrame:
    """Every vector in its shard, and every query in all shards that it visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(search)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search: Search = shared.value
        for batch in batches:
            orders = pivot_orders(_matrix(batch["embedding"]), search.pivots)
            first, spread = orders[:, 0], batch["spread"].to_numpy()
            shard = (search.starts[first] + spread % search.counts[first]) // search.width
            group = np.arange(search.groups)
            rows = [np.repeat(np.arange(len(orders)), search.groups)]
            parts = [(shard[:, None] * search.groups + group).ravel()]
            for row in np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False)):
                visited = _visited(search, orders[row])
                rows.append(np.full(len(visited), row))
                parts.append(visited * search.groups + spread[row] % search.groups)
            taken = np.concatenate(rows)
            asks = np.arange(len(taken)) >= len(rows[0])
            flat = pa.array(orders.ravel())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(parts)), pa.array(asks), batch["vec_id"].take(pa.array(taken)), batch["embedding"].take(pa.array(taken)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(orders) + 1, dtype=np.int32) * orders.shape[1]), flat).take(pa.array(taken)),
            ], ["part", "asks", "vec_id", "embedding", "pivots"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 62)).alias("spread")
    return vectors.select("vec_id", "embedding", queries.alias("is_query"), spread).mapInArrow(
        post, f"part long, asks boolean, vec_id long, embedding {kind}, pivots array<smallint>"
    )


def _searched(n: int, n_pivots: int, radius: int):
    """A task's search: it holds the vectors of one shard, then answers the shard's queries as they arrive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, files = None, [], None
        for batch in batches:
            parts, asks = batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if a == b:
                    continue
                if parts[a] != part:
                    part, held, files = parts[a], [], None
                rows = batch.slice(a, b - a)
                ids, orders = rows["vec_id"].to_numpy(), rows["pivots"].flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids, _matrix(rows["embedding"]), orders))
                    continue
                if held and files is None:
                    held_ids, vectors, held_orders = (np.concatenate(c) for c in zip(*held, strict=True))
                    files = pivot_files(held_orders, n_pivots)
                if files is not None:
                    for query, vector, order in zip(ids, _matrix(rows["embedding"]), orders, strict=True):
                        near = np.flatnonzero(half_footrule(files, order) <= radius)
                        found.append((query, *_nearest_rows(query, vector, held_ids[near], vectors[near], n)))
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                    pa.array(np.concatenate([i for _, i, _ in found])),
                    pa.array(np.concatenate([s for _, _, s in found])),
                ], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, n: int = NEIGHBOURS) -> DataFrame:
    """The n vectors of largest inner product found for each row that meets ``queries``.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the inner product in double
    precision; equal scores come by vec_id. Rows that :func:`usable_vectors`
    leaves out neither ask nor answer. An empty table gives no rows.
    """
    good = materialize(usable_vectors(vectors), "vectors")
    search = fit(good, good.where(queries).count(), n)
    if search is None:
        return good.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    posted = _posted(good, queries, search)
    shards = int(search.counts.sum() // search.width + 1) * search.groups
    sorted_shards = posted.repartitionById(shards, F.col("part").cast("int")).sortWithinPartitions("part", "asks")
    found = sorted_shards.mapInArrow(_searched(n, len(search.pivots), search.radius), _FOUND)
    return _best(found, n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
