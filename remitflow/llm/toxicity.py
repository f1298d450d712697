"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Only positive examples are sure; anything else may be either. The classifier
minimises a non-negative risk estimate: the loss of unlabelled text as clean,
less the part of it that the toxic share among it explains, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.words import U64, hash_words, is_space, slices, text_bytes
from remitflow.sources.tables import read_table

FEATURE_BITS = 20
#: The classifier is fitted on so many toxic and so many unlabelled documents at most.
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 6_000, 18_000
#: A word is used if toxic and unlabelled texts differ in it by so many standard errors, and so many texts hold it.
LEAST_DIFFERENCE, LEAST_TEXTS = 4.0, 5
STEPS, RATE, SHRINK = 400, 0.1, 1e-4


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct (text, word feature) pairs of whole texts, a slice at a time, and how many texts it has.

    Words are lower-cased and cut at ASCII punctuation as well as white space.
    """
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        folded = part | np.uint8(0x20)
        word = (part >= 0x80) | (folded - np.uint8(97) < 26) | (part - np.uint8(48) < 10)
        words = hash_words(np.where(word | is_space(part), part, np.uint8(0x20)), offsets[a : b + 1] - offsets[a], lower=True)
        feature = (words.hashes >> U64(64 - FEATURE_BITS)).astype(np.int64)
        text = np.repeat(np.arange(b - a), np.diff(words.first))
        if wanted is not None:
            own = wanted[feature]
            feature, text = feature[own], text[own]
        pairs = np.unique(text << FEATURE_BITS | feature)
        yield pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), b - a


class Classifier:
    """Weights of word features; the score is a logistic function of their sum."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.features = np.flatnonzero(weights)
        self.values, self.bias = weights[self.features], bias

    def score(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[self.features] = self.values
        sums = [np.bincount(t, weights[f], n) for t, f, n in _features(texts, weights != 0)]
        return 1 / (1 + np.exp(-(np.concatenate([np.zeros(0), *sums]) + self.bias)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Minimise the non-negative risk over documents given as arrays of word features.

    ``prior`` is the share of toxic documents among the unlabelled ones.
    """
    size, n_toxic, n_other = 1 << FEATURE_BITS, len(toxic), len(unlabelled)
    if not n_toxic or not n_other:
        return Classifier(np.zeros(size), float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999)))))
    counts = [np.bincount(np.concatenate(side), minlength=size) for side in (toxic, unlabelled)]
    share = sum(counts) / (n_toxic + n_other)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other)) + 1e-9
    apart = np.abs(counts[0] / n_toxic - counts[1] / n_other) > LEAST_DIFFERENCE * error
    used = np.flatnonzero(apart & (sum(counts) >= LEAST_TEXTS))
    number = np.full(size, -1)
    number[used] = np.arange(len(used))
    sides = []
    for docs in (toxic, unlabelled):
        row, column = np.repeat(np.arange(len(docs)), [len(d) for d in docs]), number[np.concatenate(docs)]
        sides.append((row[column >= 0], column[column >= 0], len(docs)))
    weights, mean, square = np.zeros(len(used) + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        chance = [1 / (1 + np.exp(-(np.bincount(r, weights[c], n) + weights[-1]))) for r, c, n in sides]
        clean_loss = [-np.log(1 - np.minimum(p, 1 - 1e-9)).mean() for p in chance]
        gradient = lambda i, slope: np.append(np.bincount(sides[i][1], slope[sides[i][0]], len(used)), slope.sum()) / sides[i][2]
        as_clean = gradient(1, chance[1]) - prior * gradient(0, chance[0])
        # Below zero the estimate only fits noise: step back from it instead.
        if clean_loss[1] - prior * clean_loss[0] < 0:
            slope = -as_clean
        else:
            slope = prior * gradient(0, chance[0] - 1) + as_clean
        slope = slope + SHRINK * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    whole = np.zeros(size)
    whole[used] = weights[:-1]
    return Classifier(whole, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from labelled documents (doc_id, toxic) and the text of all ``docs``.

    Only the labels' toxic rows are examples; the share of them among all
    labelled rows is the class prior. Both samples are drawn by a hash of the id.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = float(known.agg(F.avg("toxic")).first()[0] or 0.0)
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(SAMPLE_TOXIC).select("doc_id", F.lit(True).alias("sure"))
    others = docs.select("doc_id").orderBy(order).limit(SAMPLE_UNLABELLED).select("doc_id", F.lit(False).alias("sure"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes] = []
            for text, feature, n in _features(batch["text"]):
                cuts = np.searchsorted(text, np.arange(n + 1))
                out += [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["sure"], pa.array(out, pa.binary())], ["sure", "features"])

    # Both samples have a fixed number of ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.unionAll(others)), "doc_id").select("sure", "text")
    rows = sample.mapInArrow(features, "sure boolean, features binary").collect()
    toxic, unlabelled = ([np.frombuffer(r.features, np.int32) for r in rows if r.sure == sure] for sure in (True, False))
    return fit(toxic, unlabelled, prior)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id and score (0 to 1) of every document.

    A null text counts as empty and gets the score of a text without telling
    words. Repeated rows are all scored; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(classifier.score(batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    classifier = train(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
