"""Near-duplicate documents by weighted similarity of their word shingles.

A document is the multiset of its runs of five words. BagMinHash draws points
from a Poisson process over each shingle's weight axis, cut into intervals that
double in length, and keeps the earliest point of each signature place. Two
documents agree at a place with a probability equal to their weighted Jaccard
similarity. Signatures are cut into bands. Documents that bands connect, directly
or through others, are gathered and compared by the exact overlap of their
multisets, so no pair of candidates is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.llm.graph import groups
from remitflow.llm.words import U64, mix, shingles, word_slices
from remitflow.operators.ranking import rank_rows
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table


DRAWN_AT_ONCE = 1 << 15
MARK = U64((1 << 48) - 1)


class Parameters(NamedTuple):
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 32
    band_places: int = 5  # a pair at 0.8 shares no band in 3 of a million cases
    block: int = 5_000  # documents that a task holds to compare others with
    leaders: int = 32  # of a larger group, with which all its documents are compared first


def _bags(words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 48 bits of the shingle's hash, and how often it occurs."""
    hashes, first = shingles(words, k)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, counts = np.unique(text.astype(U64) << U64(48) | hashes >> U64(16), return_counts=True)
    return (keys >> U64(48)).astype(np.int64), keys & MARK, counts


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Arrival time of the first point at each place, for every text; infinite for a text without shingles.

    Interval 0 of the weight axis is [0, 1); interval j is [2^(j-1), 2^j). A
    point of an interval counts for a shingle if it lies below its weight.
    """
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    seed = mix(shingle[at] << U64(6) | level.astype(U64))
    owner, top = text[at], weight[at]
    total = np.bincount(text, weight, texts)
    out = np.full(texts * places, np.inf)
    # By this time 95 % of texts have a point at every place; the others start again with twice the time.
    until = places / np.maximum(total, 1) * (np.log(places) + 3)
    while len(owner):
        time, turn, left = np.zeros(len(owner)), 0, np.arange(len(owner))
        while len(left):
            # The fewer processes still run (those of short texts), the more points each draws at once.
            steps = min(max(DRAWN_AT_ONCE // len(left), 1), 512)
            draw = mix(seed[left, None] + np.arange(turn + 1, turn + steps + 1, dtype=U64) * U64(0x9E3779B97F4A7C15))
            when = np.log(((draw >> U64(11)).astype(float) + 0.5) / 2.0**53) / -length[left, None]
            when[:, 0] += time[left]
            np.cumsum(when, axis=1, out=when)
            alive = when <= until[owner[left], None]
            point, draw = left[np.nonzero(alive)[0]], mix(draw[alive])
            below = low[point] + length[point] * ((draw >> U64(32)) / 2.0**32) < top[point]
            place = ((draw & U64(0xFFFFFFFF)) * U64(places) >> U64(32)).astype(np.int64)
            np.minimum.at(out, (owner[point] * places + place)[below], when[alive][below])
            time[left] = when[:, -1]
            left, turn = left[alive[:, -1]], turn + steps
        again = np.isinf(out.reshape(texts, places)).any(1)[owner]
        owner, seed, low, length, top = owner[again], seed[again], low[again], length[again], top[again]
        until = until * 2
    return out.reshape(texts, places)


def _banded(docs: DataFrame, p: Parameters) -> DataFrame:
    """doc_id and the hash of each of its bands. No row for a text without words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_slices(batch["text"]):
                texts = len(words.first) - 1
                found = signatures(*_bags(words, p.shingle_words), texts, p.bands * p.band_places)
                full = np.flatnonzero(np.isfinite(found[:, 0]))
                # Single precision, as the last bits of a logarithm may differ between processors.
                bits = found[full].astype(np.float32).view(np.uint32).astype(U64)
                band = mix(np.tile(np.arange(p.bands, dtype=U64), (len(full), 1)))
                for j in range(p.band_places):
                    band = mix(band * U64(31) + bits.reshape(len(full), p.bands, p.band_places)[:, :, j])
                owner = batch["doc_id"].slice(at, texts).take(pa.array(np.repeat(full, p.bands)))
                yield pa.RecordBatch.from_arrays([owner, pa.array(band.ravel().view(np.int64))], ["doc_id", "band"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, band long")


def _marked(docs: DataFrame, p: Parameters) -> DataFrame:
    """family, doc_id and the document's multiset as a set: a 48-bit mark for each shingle's first, second, ... occurrence."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_slices(batch["text"]):
                text, shingle, count = _bags(words, p.shingle_words)
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                marks = mix(np.repeat(shingle, count) + mix(turn.astype(U64))) & MARK
                texts = len(words.first) - 1
                ends = np.searchsorted(np.repeat(text, count), np.arange(texts + 1)) * 8
                found = pa.Array.from_buffers(pa.large_binary(), texts, [None, pa.py_buffer(ends), pa.py_buffer(marks)])
                yield pa.RecordBatch.from_arrays(
                    [batch["family"].slice(at, texts), batch["doc_id"].slice(at, texts), found.cast(pa.binary())], ["family", "doc_id", "marks"]
                )

    return docs.select("family", "doc_id", "text").mapInArrow(marked, "family long, doc_id long, marks binary")


class _Held:
    """Documents of one block, by the marks that they hold."""

    def __init__(self, classes: list[int], marks: list[np.ndarray], similarity: float) -> None:
        self.classes, self.similarity = np.array(classes), similarity
        self.sizes = np.array([len(m) for m in marks])
        every = np.concatenate(marks)
        order = np.argsort(every, kind="stable")
        self.marks, self.owners = every[order], np.repeat(np.arange(len(marks)), self.sizes)[order]
        for own in marks:
            if (self.classes == self.classes[0]).all():
                break
            joined = np.unique(self.classes[self.alike(own)])
            if len(joined) > 1:
                self.classes[np.isin(self.classes, joined)] = joined[0]

    def alike(self, marks: np.ndarray) -> np.ndarray:
        """The documents whose multisets are similar enough to another one, by their exact overlap."""
        low, high = np.searchsorted(self.marks, marks, "left"), np.searchsorted(self.marks, marks, "right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        shared = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero((shared > 0) & (shared >= self.similarity * (self.sizes + len(marks) - shared)))


def _linked(rows: DataFrame, p: Parameters) -> DataFrame:
    """Pairs (a, b) of classes that are one, from rows (family, block, asks, class, marks).

    The rows of a block that do not ask are held and compared with one another,
    then with those that ask, as they arrive.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, classes, marks, held, found = None, [], [], None, set()

        def settled() -> _Held | None:
            if not classes:
                return None
            now = _Held(classes, marks, p.similarity)
            found.update((a, b) for a, b in zip(classes, now.classes.tolist(), strict=True) if a != b)
            return now

        for batch in batches:
            for *own, asks, label, packed in zip(*(batch[c].to_pylist() for c in ("family", "block", "asks", "class", "marks")), strict=True):
                if own != block:
                    held = held or settled()
                    block, classes, marks, held = own, [], [], None
                if not asks:
                    classes.append(label)
                    marks.append(np.frombuffer(packed, U64))
                    continue
                held = held or settled()
                if held and (held.classes != label).any():
                    found.update((label, b) for b in held.classes[held.alike(np.frombuffer(packed, U64))].tolist() if b != label)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found.clear()
        held or settled()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    keys = ["family", "block"]
    ordered = rows.select(*keys, "asks", "class", "marks").repartition(*keys).sortWithinPartitions(*keys, "asks")
    return ordered.mapInArrow(compared, "a long, b long")


def _large_families(rows: DataFrame, p: Parameters) -> DataFrame:
    """Links (a, b) inside families (family, doc_id, marks, size) that no single task should hold.

    All documents are first compared with a few leaders, which brings most near
    copies into one class. Then the family is cut into blocks by class, and
    each document is compared with the earlier blocks, except those that only hold its own class.
    """
    blocks = F.ceil(F.col("size") / p.block).cast("int")
    leaders = rows.withColumn("place", F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("doc_id"), "doc_id")))
    leaders = leaders.where(F.col("place") <= p.leaders).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    asked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    columns = ["family", "block", F.col("doc_id").alias("class"), "marks"]
    first = materialize(_linked(leaders.select(*columns, F.lit(False).alias("asks")).unionByName(asked.select(*columns, F.lit(True).alias("asks"))), p), "leader-links")

    classes = groups(first)
    classed = rows.join(classes, rows["doc_id"] == classes["node"], "left").withColumn("class", F.coalesce("group", "doc_id"))
    placed = rank_rows(classed.select("family", "doc_id", "class", "marks"), order=[("class", False)], tiebreak=[("doc_id", False)], keys=["family"], row_number="place")
    placed = materialize(placed.withColumn("block", F.floor((F.col("place") - 1) / p.block).cast("int")), "family-blocks")
    spans = placed.groupBy("family", "block").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    later = placed.withColumnRenamed("block", "own").join(spans, "family").where("block < own AND (least != class OR most != class)")
    columns = ["family", "block", "class", "marks"]
    rest = _linked(placed.select(*columns, F.lit(False).alias("asks")).unionByName(later.select(*columns, F.lit(True).alias("asks"))), p)
    return first.unionAll(rest)


def near_copies(docs: DataFrame, parameters: Parameters = Parameters()) -> DataFrame:
    """The class of every document: doc_id, class_id, class_size and kept.

    Documents are linked if their texts are equal or their shingles' weighted
    Jaccard similarity reaches ``similarity``; classes are the connected groups
    of links. class_id is the class's smallest doc_id, and that document is kept.

    Equal texts are settled first, so only different ones are compared. Those
    connected by shared bands form a family, which one task holds and compares
    in full; families of more than ``block`` documents are cut into blocks.

    A text of fewer than five words is one shingle. Null counts as empty; texts
    without words are alike only if equal. Rows with a null doc_id are a class
    of their own each; rows with the same doc_id share a class. Other columns
    are ignored. An empty table gives an empty result.
    """
    p = parameters
    digest = [F.xxhash64(F.coalesce("text", F.lit(""))).alias("h"), F.md5(F.coalesce("text", F.lit(""))).alias("digest")]
    rows = materialize(docs.select("doc_id", *digest), "texts")
    identified = rows.where("doc_id IS NOT NULL")
    first = materialize(identified.groupBy("h", "digest").agg(F.min("doc_id").alias("first_id")), "distinct-texts")
    same = identified.join(first, ["h", "digest"]).where("doc_id != first_id").select("doc_id", "first_id")
    banded = materialize(_banded(docs.where("doc_id IS NOT NULL"), p).join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    families = groups(banded.join(shared, "band").select("doc_id", "least"))
    sizes = families.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    # A written table, so that Spark knows its size and moves the texts only if it is too large to broadcast.
    members = materialize(families.join(sizes, "group").select(F.col("node").alias("doc_id"), F.col("group").alias("family"), "size"), "families")

    small, large = (members.where(F.col("size") <= p.block), members.where(F.col("size") > p.block))
    marks = _marked(docs.join(small.drop("size"), "doc_id"), p)
    links = _linked(marks.select("family", F.lit(0).alias("block"), F.lit(False).alias("asks"), F.col("doc_id").alias("class"), "marks"), p)
    if not large.isEmpty():
        marks = _marked(docs.join(large.drop("size"), "doc_id"), p)
        links = links.unionAll(_large_families(materialize(marks.join(large.select("doc_id", "size").distinct(), "doc_id"), "large-families"), p))
    classes = groups(same.unionAll(materialize(links, "links")))

    classed = rows.select("doc_id").join(classes, rows["doc_id"] == classes["node"], "left")
    classed = classed.select("doc_id", F.coalesce("group", "doc_id").alias("class_id"))
    sizes = classed.where("class_id IS NOT NULL").groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classed.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"), F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies(read_table(spark, folder, "documents"))
