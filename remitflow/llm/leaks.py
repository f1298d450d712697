"""Benchmark passages in training documents, found by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
counts from the whole corpus. A randomised SVD gives the space in which the
passages lie. Every document is read in overlapping windows; a window near a
passage in that space is a candidate. Passages with few telling words are
searched by all their words instead. The longest common subsequence of words,
and a check that the passage's end (the answer) is there, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.words import U64, Words, hash_words, is_space, slices, text_bytes
from remitflow.sources.tables import read_table

PASSAGE_WORDS = 48  # at most; a subsequence of it fits a 64-bit number
WINDOW, STRIDE = 64, 32
ANSWER_WORDS = 6
RARE_SHARE = 0.1  # a word is telling if fewer of all documents hold it outside copied runs
COPIED_RUN = 3  # words in a row that a passage has too
FEW_TELLING = 12  # a passage with fewer telling words is also searched by all its words
RANK = 256
_FOUND = "item_id long, cosine double, common double, answer_found boolean"
#: Passages searched in one reading of the corpus; a larger benchmark takes several.
PASSAGES_AT_ONCE = 2_000


class Limits(NamedTuple):
    cosine: float = 0.4  # for a candidate
    copied: float = 0.8  # of a passage's words, in order
    paraphrased: float = 0.6  # the same, where the answer is there too
    least_words: int = 8  # a shorter passage must be there whole


def _plain_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Lower-cased words without ASCII punctuation."""
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        word = (part >= 0x80) | ((part | np.uint8(0x20)) - np.uint8(97) < 26) | (part - np.uint8(48) < 10) | is_space(part)
        yield a, hash_words(np.where(word, part, np.uint8(0x20)), offsets[a : b + 1] - offsets[a], lower=True)


def _common(passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each row pair; zeros are padding.

    Bit-parallel: one 64-bit number per pair holds a row of the usual table.
    """
    row = np.full(len(passages), ~U64(0))
    bits = np.zeros((len(passages), 8), np.uint8)
    used = bits[:, : -(-passages.shape[1] // 8)]
    for word in np.where(windows == 0, ~U64(0), windows).T:
        used[:] = np.packbits(passages == word[:, None], axis=1, bitorder="little")
        both = row & bits.view("<u8")[:, 0]
        row = (row + both) | (row - both)
    return np.bitwise_count(~row).astype(np.int64)


def _runs(at: np.ndarray, known: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of every COPIED_RUN known words in a row of one text; ``at`` numbers the words below ``size``."""
    n = max(len(at) - COPIED_RUN + 1, 0)
    whole = text[:n] == text[len(at) - n :]
    for i in range(COPIED_RUN):
        whole &= known[i : i + n]
    first = np.flatnonzero(whole)
    run = np.zeros(len(first), np.int64)
    for i in range(COPIED_RUN):
        run = run * size + at[first + i]
    return first, run


class Index:
    """The latent space of some passages, and each passage's place in it."""

    def __init__(self, passages: list[tuple[int, np.ndarray]], n_docs: int, counts: dict[int, int], limits: Limits) -> None:
        self.limits = limits
        self.items = np.array([i for i, _ in passages])
        self.words = np.zeros((len(passages), PASSAGE_WORDS), U64)
        for row, (_, words) in zip(self.words, passages, strict=True):
            row[: len(words)] = words
        self.sizes = (self.words != 0).sum(1)
        words = np.unique(self.words[self.words != 0])
        known = np.array([counts.get(int(w), 0) for w in words.view(np.int64)])
        # Only telling words take part in the latent search; common ones line up in any two texts.
        telling = known <= max(RARE_SHARE * n_docs, 2)
        self.vocabulary, known = words[telling], known[telling]
        self.idf = np.log((n_docs + 1) / (known + 1)) + 0.01
        self.telling = np.where(np.isin(self.words, self.vocabulary), self.words, U64(0))
        # A bitmap of hash beginnings rules out most words of the corpus at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary >> U64(44)).astype(np.int64)] = True
        n_telling = (self.telling != 0).sum(1)
        short = self.sizes < limits.least_words
        # Few common words in order are in any text; a short passage of such words must stand together.
        self.together = short & (n_telling == 0)
        self.few = np.flatnonzero(n_telling < FEW_TELLING)
        wanted, sizes = self.words[self.few], self.sizes[self.few]
        self.all_words = np.unique(wanted[wanted != 0])
        row, column = np.nonzero(wanted)
        self.holds, self.ends = np.zeros((2, len(self.all_words), len(self.few)), np.float32)
        word = np.searchsorted(self.all_words, wanted[row, column])
        np.add.at(self.holds, (word, row), 1)
        last = column >= sizes[row] - ANSWER_WORDS
        np.add.at(self.ends, (word[last], row[last]), 1)
        self.least_copied = np.where(short[self.few], 1.0, limits.copied) * sizes - 1e-3
        self.least_paraphrased = np.where(short[self.few], 1.0, limits.paraphrased) * sizes - 1e-3

    def matrix(self, rows: slice) -> np.ndarray:
        """TF-IDF rows of some passages."""
        words = self.telling[rows]
        out = np.zeros((len(words), len(self.vocabulary)), np.float32)
        row, column = np.nonzero(words)
        np.add.at(out, (row, np.searchsorted(self.vocabulary, words[row, column])), 1)
        return out * self.idf.astype(np.float32)

    def reduce(self, spark: SparkSession) -> None:
        """Randomised SVD: an orthonormal basis from one power step over all passages, in parallel."""
        rank = min(RANK, len(self.items), len(self.vocabulary))
        draw = np.random.default_rng(0).normal(size=(len(self.vocabulary), rank)).astype(np.float32)
        shared = spark.sparkContext.broadcast((self, draw))

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, draw = shared.value
            for batch in batches:
                for start in batch["id"].to_pylist():
                    part = index.matrix(slice(start, start + 250))
                    yield pa.RecordBatch.from_arrays([pa.array([(part.T @ (part @ draw)).tobytes()])], ["sum"])

        parts = spark.range(0, len(self.items), 250).mapInArrow(step, "sum binary")
        total = sum(np.frombuffer(r["sum"], np.float32).astype(float) for r in parts.toLocalIterator()).reshape(draw.shape)
        basis = np.linalg.qr(total)[0].astype(np.float32)
        places = self.matrix(slice(None)) @ basis
        self.weighted = basis * self.idf[:, None].astype(np.float32)
        self.norms = np.linalg.norm(places, axis=1)
        self.places = places / np.maximum(self.norms[:, None], 1e-9)

    def search(self, words: Words) -> list[tuple[np.ndarray, ...]]:
        """Text, passage, cosine, share of common words and answer check of each leak in some texts."""
        counts = np.diff(words.first)
        windows = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + (counts > 0)
        text = np.repeat(np.arange(len(counts)), windows)
        start = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        out = self._search_latent(words, text, start) if len(self.vocabulary) else []
        return out + self._search_all_words(words, text, start) if len(self.few) else out

    def _search_all_words(self, words: Words, text: np.ndarray, start: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Leaks of the passages with few telling words.

        Every window that has enough of a passage's words, in whatever order, is
        compared, so none is missed. The cosine is that of the words' counts.
        """
        hashes = words.hashes
        at = np.minimum(np.searchsorted(self.all_words, hashes), len(self.all_words) - 1)
        near = np.flatnonzero(self.all_words[at] == hashes)
        at = at[near]
        low = np.searchsorted(near, np.maximum(start - STRIDE, words.first[text]))
        high = np.searchsorted(near, np.minimum(start + WINDOW + STRIDE, words.first[text + 1]))
        full = high > low
        text, start, low, high = text[full], start[full], low[full], high[full]
        lengths = np.linalg.norm(self.holds, axis=0)
        out = []
        for a in range(0, len(text), 512):
            t, s, begin, n = text[a : a + 512], start[a : a + 512], low[a : a + 512], (high - low)[a : a + 512]
            inner = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
            there = np.zeros((len(t), len(self.all_words)), np.float32)
            there[np.repeat(np.arange(len(t)), n), at[inner]] = 1
            shared = there @ self.holds
            row, few = np.nonzero(shared >= self.least_paraphrased)
            enough = shared[row, few] >= self.least_copied[few]
            if not enough.all():
                ends = np.minimum(self.sizes[self.few], ANSWER_WORDS) - 1
                enough |= (there @ self.ends)[row, few] >= ends[few]
            row, few = row[enough], few[enough]
            if len(row):
                cosine = shared[row, few] / (np.sqrt(there.sum(1))[row] * lengths[few])
                passage = self.few[few]
                out.append((t[row], passage, cosine, *self._verified(hashes, words.first, t[row], s[row], passage)))
        return out

    def _search_latent(self, words: Words, text: np.ndarray, start: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Leaks whose telling words lie near a passage in the latent space."""
        hashes = words.hashes
        near = np.flatnonzero(self.maybe[(hashes >> U64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[near]), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == hashes[near]
        near, at = near[hit], at[hit]
        mass = np.zeros(len(hashes) + 1)
        mass[near + 1] = self.idf[at] ** 2
        mass = np.cumsum(mass)
        end = np.minimum(start + WINDOW, words.first[text + 1])
        # A window that lacks even half of the lightest passage's weight holds none of them.
        heavy = mass[end] - mass[start] >= max(0.25 * self.norms[self.norms > 0].min() ** 2, 1e-6)
        text, start, end = text[heavy], start[heavy], end[heavy]
        out = []
        for a in range(0, len(text), 512):
            t, s, e = text[a : a + 512], start[a : a + 512], end[a : a + 512]
            low, high = np.searchsorted(near, s), np.searchsorted(near, e)
            counts, begins = high - low, np.cumsum(high - low) - (high - low)
            inner = np.arange(counts.sum()) + np.repeat(low - begins, counts)
            vectors = np.add.reduceat(self.weighted.take(at[inner], 0), begins)
            shared = vectors @ self.places.T
            cosine = shared / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            # A leak also has a good part of the passage's own weight, which one shared word has not.
            row, passage = np.nonzero((cosine >= self.limits.cosine) & (shared >= self.limits.cosine * self.norms))
            if len(row):
                out.append((t[row], passage, cosine[row, passage], *self._verified(hashes, words.first, t[row], s[row], passage)))
        return out

    def _verified(self, hashes: np.ndarray, first: np.ndarray, text: np.ndarray, start: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of the passage's words found in order around the window, and whether its last words are there."""
        places = start[:, None] + np.arange(-STRIDE, WINDOW + STRIDE)
        inside = (places >= first[text][:, None]) & (places < first[text + 1][:, None])
        around = np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], U64(0))
        wanted, sizes = self.words[passage], self.sizes[passage]
        common, answer = _common(wanted, around) / sizes, np.zeros(len(text), bool)
        # Most candidates have too few words in order, whatever else they have.
        likely = np.flatnonzero(common >= self.limits.paraphrased)
        passage, around, wanted, sizes = passage[likely], around[likely], wanted[likely], sizes[likely]
        together = self.together[passage]
        ends = np.where(together, sizes, np.minimum(sizes, ANSWER_WORDS))
        tail = np.where(np.arange(PASSAGE_WORDS) >= (sizes - ends)[:, None], wanted, U64(0))
        # The answer's words must stand together, not anywhere in the window.
        ended = np.zeros(len(likely), bool)
        for a in range(0, around.shape[1] - ANSWER_WORDS, 4):
            ended |= _common(tail, around[:, a : a + ANSWER_WORDS + 4]) >= ends - ~together
        telling = self.telling[passage]
        share = _common(telling, around) / np.maximum((telling != 0).sum(1), 1)
        share = np.minimum(common[likely], np.where((telling != 0).any(1), share, 1.0))
        common[likely], answer[likely] = np.where(together & ~ended, 0.0, share), ended
        return common, answer


def _passages(benchmark: DataFrame) -> list[tuple[int, np.ndarray]]:
    out = []
    for item, text in benchmark.toLocalIterator():
        (_, words), = _plain_words(pa.array([text]))
        n = -(-len(words.hashes) // PASSAGE_WORDS)
        out += [(item, part) for part in np.array_split(words.hashes, n) if len(part)] if n else []
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Documents that hold a passage of the benchmark (item_id, text), with the item.

    Returns doc_id, item_id, cosine, common (share of the passage's words found
    in order) and answer_found, one row per document and item, with the best
    passage. Words are compared in lower case without punctuation.

    A word held by more than RARE_SHARE of the documents tells little. Runs of
    words copied from a passage do not count for that, so a passage that leaked
    into many documents keeps its telling words. A short passage of common words
    alone is a leak where its words stand together. Null and empty texts hold
    and leak nothing; neither do items with a null id. Repeated documents or
    items are reported once. Other columns are ignored. An empty table on either
    side gives an empty result.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    passages = _passages(benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct())
    n_docs = docs.count() if passages else 0
    found = spark.createDataFrame([], f"doc_id {kind}, {_FOUND}")
    for begin in range(0, len(passages), PASSAGES_AT_ONCE):
        part = passages[begin : begin + PASSAGES_AT_ONCE]
        joined = np.concatenate([w for _, w in part])
        vocabulary, at = np.unique(joined, return_inverse=True)
        owner = np.repeat(np.arange(len(part)), [len(w) for _, w in part])
        copied = np.unique(np.append(_runs(at, np.ones(len(at), bool), owner, len(vocabulary))[1], -1))

        def count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray = vocabulary, copied: np.ndarray = copied) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(vocabulary), np.int64)
            for batch in batches:
                for _, words in _plain_words(batch["text"]):
                    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                    hit = vocabulary[at] == words.hashes
                    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                    first, run = _runs(at, hit, text, len(vocabulary))
                    first = first[copied[np.searchsorted(copied, run, "right") - 1] == run]
                    for i in range(COPIED_RUN):
                        hit[first + i] = False
                    total += np.bincount(np.unique(text[hit] * len(vocabulary) + at[hit]) % len(vocabulary), minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

        sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
        index = Index(part, n_docs, dict(tuple(r) for r in sums.collect()), limits)
        if len(index.vocabulary):
            index.reduce(spark)
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for first, words in _plain_words(batch["text"]):
                    for text, passage, cosine, common, answer in index.search(words):
                        least = np.where(index.sizes[passage] < index.limits.least_words, 1.0, np.where(answer, index.limits.paraphrased, index.limits.copied))
                        leak = common >= least
                        columns = [
                            batch["doc_id"].take(pa.array(text[leak] + first)), pa.array(index.items[passage[leak]]),
                            pa.array(cosine[leak].astype(float)), pa.array(common[leak]), pa.array(answer[leak]),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "cosine", "common", "answer_found"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, {_FOUND}"))
    best = F.max(F.struct("common", "answer_found", "cosine")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.cosine", "best.common", "best.answer_found")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_leaks(*(read_table(spark, folder, t) for t in ("documents", "benchmark")))
