"""Removing lines that are copies, or nearly copies, of earlier lines.

Two lines match when one word put in, left out or replaced makes them equal.
Each line emits its deletion neighbourhood: the hash of the line without each
of its words. Lines one edit apart share such a variant. Its key also holds
which word is missing, so that lines that join are one edit apart, not two.

Most lines have no partner. Two lines one edit apart agree in their first or
last half, so only lines that share a half with another line emit variants.
Short lines emit their whole hash only: they match when they are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import blocks
from remitflow.llm.words import U64, hash_words, join_spans, mix, polynomial, slices, text_bytes
from remitflow.sources.tables import read_table

LEAST_WORDS = 5  # a shorter line goes only if it equals an earlier one
HALVES, VARIANTS = 0, 1
#: A line itself; the same line with a word left out; a line with one place open to any word.
WHOLE, SHORTENED, OPEN = 0, 1, 2
_PLACE = np.dtype([("doc_id", "<i8"), ("line", "<u4"), ("role", "u1")])


class _Lines:
    """All lines of a block of documents, in order."""

    def __init__(self, table: pa.Table) -> None:
        self.data, self.offsets = text_bytes(table["text"])
        breaks = np.flatnonzero(self.data == 0x0A)
        # A text of n breaks has n + 1 lines; a break ends the line before it.
        document = np.searchsorted(self.offsets, breaks, "right") - 1
        texts = len(self.offsets) - 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=texts) + 1)]).astype(np.int64)
        self.starts = np.empty(self.first[-1], np.int64)
        self.starts[self.first[:-1]] = self.offsets[:-1]
        inner = np.ones(len(self.starts), bool)
        inner[self.first[:-1]] = False
        self.starts[inner] = breaks + 1
        self.ends = np.empty_like(self.starts)
        self.ends[self.first[1:] - 1] = self.offsets[1:]
        last = np.zeros(len(self.starts), bool)
        last[self.first[1:] - 1] = True
        self.ends[~last] = breaks
        hashes, counts = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        bounds = np.append(self.starts, len(self.data))
        for a, b in slices(bounds):
            words = hash_words(self.data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            hashes.append(words.hashes)
            counts.append(np.diff(words.first))
        self.counts = np.concatenate(counts)
        self.begin = np.concatenate([[0], np.cumsum(self.counts)])
        self.sums, self.inverses = polynomial(np.concatenate(hashes))
        ids = table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        self.ids = np.repeat(ids, np.diff(self.first))

    def span(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.inverses[a]

    def originals(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with words that come first in this block among equal ones, and later copies."""
        compared = np.flatnonzero(self.counts)
        _, at = np.unique(self.span(self.begin[compared], self.begin[compared + 1]), return_index=True)
        first = np.zeros(len(compared), bool)
        first[at] = True
        return compared[first], compared[~first]

    def halves(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line four keys, and the line's hash to tell it from its copies."""
        a, b, n = self.begin[lines], self.begin[lines + 1], self.counts[lines]
        keys = []
        for shorter in (n, n - 1):
            half = shorter // 2
            for side, h in enumerate((self.span(a, a + half), self.span(b - half, b))):
                keys.append(mix(h + mix((shorter * 2 + side).astype(U64))))
        return np.concatenate(keys), np.tile(self.span(a, b), 4)

    def variants(self, originals: np.ndarray, paired: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, line and role of every original and of the deletion neighbourhood of the paired ones."""
        n = self.counts[paired]
        line = np.repeat(paired, n)
        a, b = self.begin[line], self.begin[line + 1]
        out = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)  # the word left out
        short = self.span(a, a + out) + (self.sums[b] - self.sums[a + out + 1]) * self.inverses[a + 1]
        whole = self.span(self.begin[originals], self.begin[originals + 1])
        gap = mix((out + 1).astype(U64) << U64(32) | self.counts[line].astype(U64))
        # Short lines have keys of their own, which no line with a word left out can meet.
        whole = np.where(self.counts[originals] < least, mix(~whole), whole)
        keys = [mix(whole), mix(short), mix(short + gap)]
        roles = np.repeat([WHOLE, SHORTENED, OPEN], [len(k) for k in keys])
        return np.concatenate(keys), np.concatenate([originals, line, line]), roles


def _answer(part: int, keys: np.ndarray, inverse: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Whether different lines share a half; whether a matching line comes earlier."""
    if part == HALVES:
        hashes = notes["doc_id"]
        one = np.zeros(len(keys), np.int64)
        one[inverse] = hashes
        shared = np.zeros(len(keys), bool)
        shared[inverse[hashes != one[inverse]]] = True
        return shared[inverse]
    order = np.lexsort((notes["line"], notes["doc_id"]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    least = np.full((3, len(keys)), len(order))
    np.minimum.at(least, (notes["role"], inverse), rank)
    partner = np.stack([np.minimum(least[WHOLE], least[SHORTENED]), least[WHOLE], least[OPEN]])
    return partner[notes["role"], inverse] < rank


def remove_copied_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document without the lines that match an earlier line.

    Lines end at a line feed. A line goes if a line before it, in a document
    with a smaller id or earlier in the same one, has the same words or all
    but one edit of them (a word put in, left out or replaced). Lines of fewer
    than ``least_words`` words must have the same words; lines without words
    stay, as they part paragraphs. All lines are judged on the text as given.
    Returns doc_id, n_lines, n_removed and kept_text.

    A null text counts as empty and has one empty line. Documents with a null
    id come first; of rows with the same id, the one with the smaller text.
    Other columns are ignored. An empty table gives an empty result.
    """
    blocked, shards = blocks.in_blocks(docs)

    def half_keys(lines: _Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        originals, _ = lines.originals()
        long = originals[lines.counts[originals] >= least_words]
        keys, hashes = lines.halves(long)
        order = np.argsort(keys, kind="stable")
        return long, keys[order], hashes[order], order

    def ask_halves(key: tuple, table: pa.Table) -> pa.Table:
        _, keys, hashes, _ = half_keys(_Lines(blocks.ordered(table)))
        notes = np.zeros(len(keys), _PLACE)
        notes["doc_id"] = hashes.view(np.int64)
        return blocks.requests(key[0].as_py(), [(HALVES, keys, notes)], shards)

    def variants(lines: _Lines, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        long, _, _, order = half_keys(lines)
        shared = np.zeros(len(order), bool)
        shared[order] = blocks.answers(replies, HALVES, bool)
        keys, line, role = lines.variants(lines.originals()[0], long[shared.reshape(4, -1).any(0)], least_words)
        order = np.argsort(keys, kind="stable")
        return keys[order], line[order], role[order]

    def ask_variants(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        lines = _Lines(blocks.ordered(table))
        keys, line, role = variants(lines, replies)
        notes = np.zeros(len(keys), _PLACE)
        notes["doc_id"], notes["line"], notes["role"] = lines.ids[line], line, role
        return blocks.requests(key[0].as_py(), [(VARIANTS, keys, notes)], shards)

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        lines = _Lines(table)
        _, line, _ = variants(lines, replies)
        removed = np.zeros(len(lines.starts), bool)
        removed[lines.originals()[1]] = True
        removed[line[blocks.answers(replies, VARIANTS, bool)]] = True
        gone = np.concatenate([[0], np.cumsum(removed)])[lines.first]
        return pa.table({
            "doc_id": table["doc_id"], "n_lines": np.diff(lines.first), "n_removed": np.diff(gone),
            "kept_text": join_spans(lines.data, lines.first, lines.starts, lines.ends, ~removed),
        })

    by_block = blocked.groupBy("block")
    halves = blocks.answered(by_block.applyInArrow(ask_halves, blocks.REQUEST), _answer, _PLACE)
    asked = by_block.cogroup(halves.groupBy("block")).applyInArrow(ask_variants, blocks.REQUEST)
    replies = halves.unionAll(blocks.answered(asked, _answer, _PLACE))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(
        remove, f"doc_id {kind}, n_lines long, n_removed long, kept_text string"
    )


def documents_without_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Copied lines removed from every document, with a digest of the text that is left."""
    left = remove_copied_lines(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
