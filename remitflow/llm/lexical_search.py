"""Ranked lexical search for many queries at once, scoring equal bags of words once.

Of a document's text, only the terms that some query uses, how often they
occur, and the document's length matter to a score. Documents are cut down to
that, grouped into classes that agree in all of it, and every class is scored
once. The best classes are expanded into their documents at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitflow.llm.words import Words, hash_words, slices, text_bytes
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

BEST = 10
#: Queries answered in one reading of the documents; more take several readings.
ITEMS_AT_ONCE = 2_000
#: Classes and terms multiplied at a time. Sums over so many terms are exact in double precision.
CLASSES_AT_ONCE, TERMS_AT_ONCE = 1_024, 4_096


class Vocabulary(NamedTuple):
    """The distinct terms of some items, and which item uses which."""

    ids: list[int | None]
    terms: np.ndarray  # hashes in order
    item_of: np.ndarray
    term_of: np.ndarray


def term_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Words]]:
    """The terms of a text column, a slice of texts at a time.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        inside = (part >= 0x80) | ((part | np.uint8(0x20)) - np.uint8(97) < 26) | (part - np.uint8(48) < 10)
        yield a, hash_words(np.where(inside, part, np.uint8(0x20)), offsets[a : b + 1] - offsets[a], lower=True)


def _vocabulary(items: pa.Table) -> Vocabulary:
    """Terms of items; rows with the same item_id are one item with the terms of all of them."""
    ids = pc.unique(items["item_id"]).to_pylist()
    number = {i: n for n, i in enumerate(ids)}
    rows = np.array([number[i] for i in items["item_id"].to_pylist()], np.int64)
    found = [(rows[a + np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))], w.hashes) for a, w in term_slices(items["text"])]
    item, term = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (rows[:0], np.zeros(0, np.uint64))
    terms, term = np.unique(term, return_inverse=True)
    pairs = np.unique(np.stack([item, term]), axis=1)
    return Vocabulary(ids, terms, *pairs)


def bags(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's id, number of terms, and bag: its terms of the vocabulary with their counts.

    A bag is a row of 32-bit pairs (term number, count) in order of the terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for a, words in term_slices(batch["text"]):
                n = np.diff(words.first)
                at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
                known = terms[at] == words.hashes if len(terms) else np.zeros(len(at), bool)
                # One number holds document and term, so one sort counts all bags of the slice.
                text = np.repeat(np.arange(len(n)), n)[known]
                keys, counts = np.unique(text * len(terms) + at[known], return_counts=True)
                pairs = np.stack([keys % max(len(terms), 1), counts], 1).astype("<u4")
                ends = np.searchsorted(keys, np.arange(len(n) + 1) * len(terms)).astype(np.int32) * 8
                bag = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, len(n)), pa.array(n), bag], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, n long, bag binary")


def _counts_by_term(classes: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            data, offsets = _bag_pairs(batch["bag"])
            np.add.at(total, data[:, 0], np.repeat(batch["n_docs"].to_numpy(), np.diff(offsets)))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for row in classes.select("n_docs", "bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.term] = row.n
    return out


def _bag_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of bags, and where each bag begins."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4) // 8
    return np.frombuffer(data, "<u4")[ends[0] * 2 : ends[-1] * 2].reshape(-1, 2), ends - ends[0]


def term_weights(n_docs: int, df: np.ndarray) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) of each term."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)


def _scored(classes: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, best: int) -> DataFrame:
    """Each item's best classes: item, score, and the class's bag and m. Every task keeps only its own best."""
    shared = classes.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        n_items = len(vocabulary.ids)
        for batch in batches:
            kept = []
            for start in range(0, batch.num_rows, CLASSES_AT_ONCE):
                part = batch.slice(start, CLASSES_AT_ONCE)
                pairs, ends = _bag_pairs(part["bag"])
                row, tf = np.repeat(np.arange(part.num_rows), np.diff(ends)), pairs[:, 1].astype(np.int64)
                value = weights[pairs[:, 0]] * (1_000_000_000 * tf // (1000 * tf + 8 * part["m"].to_numpy()[row]))
                scores = np.zeros((n_items, part.num_rows), np.int64)
                for low in range(0, len(vocabulary.terms), TERMS_AT_ONCE):
                    used = (pairs[:, 0] >= low) & (pairs[:, 0] < low + TERMS_AT_ONCE)
                    asked = (vocabulary.term_of >= low) & (vocabulary.term_of < low + TERMS_AT_ONCE)
                    held, wanted = np.zeros((TERMS_AT_ONCE, part.num_rows)), np.zeros((n_items, TERMS_AT_ONCE))
                    held[pairs[used, 0] - low, row[used]] = value[used]
                    wanted[vocabulary.item_of[asked], vocabulary.term_of[asked] - low] = 1
                    scores += (wanted @ held).astype(np.int64)
                least = np.partition(scores, -best, axis=1)[:, -best] if part.num_rows > best else np.ones(n_items, np.int64)
                item, row = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                kept.append((item, scores[item, row], row + start))
            item, points, row = (np.concatenate(c) for c in zip(*kept, strict=True))
            order = np.lexsort((batch["first_id"].to_numpy()[row], -points, item))
            item, points, row = item[order], points[order], row[order]
            place = np.arange(len(item)) - np.searchsorted(item, item)
            item, points, row = item[place < best], points[place < best], pa.array(row[place < best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(item.astype(np.int32)), pa.array(points), *[batch[c].take(row) for c in ("first_id", "m", "bag")]],
                ["item", "score", "first_id", "m", "bag"],
            )

    return classes.select("first_id", "m", "bag").mapInArrow(score, "item int, score long, first_id long, m long, bag binary")


def _top(rows: DataFrame, by: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first n rows of each group. The limit by rank also works before the shuffle."""
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= n)


def _search(docs: DataFrame, vocabulary: Vocabulary, best: int) -> DataFrame:
    rows = materialize(bags(docs, vocabulary.terms), "bags")
    n_docs, length = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Only a document with one of the terms can score; the others are in the two counts above.
    m = F.expr(f"10 + (90 * n * {n_docs}L) div {max(length, 1)}L")
    held = rows.where(F.length("bag") > 0).select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), m.alias("m"), "bag")
    classes = materialize(held.groupBy("m", "bag").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_docs")), "bag-classes")
    weights = term_weights(n_docs, _counts_by_term(classes, len(vocabulary.terms)))

    # The best documents lie in the best classes, if equal scores go by each class's first document.
    scored = _scored(classes, vocabulary, weights, best)
    winners = materialize(_top(scored, ["item"], [F.desc("score"), F.asc("first_id")], best), "best-classes").drop("rank", "first_id")
    # At most ``best`` classes of ITEMS_AT_ONCE items: their hashes fit any task. The bags themselves are compared below.
    wanted = winners.select(F.xxhash64("m", "bag").alias("class")).distinct()
    members = held.withColumn("class", F.xxhash64("m", "bag")).join(F.broadcast(wanted), "class", "left_semi")
    members = _top(members, ["m", "bag"], [F.asc("doc_id")], best).drop("rank")
    return _top(winners.join(members, ["m", "bag"]), ["item"], [F.desc("score"), F.asc("doc_id")], best)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The best-scoring documents of each item, over all documents: item_id, rank, doc_id and score.

    A score sums, over the item's distinct terms, the term's weight times a part
    that grows with its count and shrinks with the document's length. Documents
    with score 0 are not returned; equal scores come by doc_id, a null one last.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. A null text has no terms. Rows with the same item_id, null
    included, are one item with the terms of all of them. Documents that repeat
    a doc_id count one by one. Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    blocks = items.select("item_id").distinct().count() // ITEMS_AT_ONCE + 1
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not texts.num_rows:
            continue
        vocabulary = _vocabulary(texts)
        names = spark.createDataFrame(list(enumerate(vocabulary.ids)), "item int, item_id long")
        result = _search(docs, vocabulary, best).join(F.broadcast(names), "item")
        doc_id = F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id")
        found = found.unionByName(result.select("item_id", "rank", doc_id, "score"))
    return found


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
