"""Removing passages that repeat earlier text, within and across documents.

Seeds are winnowed: of all seed-length word runs inside a window of the least
repeat length, the one with the smallest hash. Equal windows choose equal
seeds, so a window can only repeat where its seed occurs twice. Those seeds
are extended both ways by looking up every window around them; consecutive
repeated windows join into maximal repeats.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import blocks
from remitflow.llm.words import U64, Words, is_space, join_spans, runs_of, word_slices
from remitflow.sources.tables import read_table

SEEDS, WINDOWS = 0, 1


class Parameters(NamedTuple):
    least_words: int = 20  # length of a repeat
    seed_words: int = 10


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :])


def _windows(words: Words, p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of a slice's windows, the seed hash of each, and the hashes of the chosen seed places."""
    n, choices = len(words.hashes), p.least_words - p.seed_words + 1
    if n < p.least_words:
        return np.zeros(0, np.int64), np.zeros(0, U64), np.zeros(0, U64)
    seeds = runs_of(words.hashes, p.seed_words)
    least = _sliding(seeds, choices, np.minimum)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    inside = np.arange(len(least)) + p.least_words <= ends[: len(least)]
    least[~inside] = 0
    edge = np.zeros(choices - 1, U64)
    chosen = seeds == _sliding(np.concatenate([edge, least, edge]), choices, np.maximum)
    starts = np.flatnonzero(inside)
    return starts, least[starts], seeds[chosen]


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate([np.zeros(0, U64), *parts]), return_counts=True)
    return keys, np.minimum(counts, 2).astype(np.uint8)


def _repeated_windows(table: pa.Table, seeds: np.ndarray, repeated: np.ndarray, p: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window whose seed repeats somewhere, and its first word's place among the block's words."""
    hashes, places, before = [np.zeros(0, U64)], [np.zeros(0, np.int64)], 0
    for _, words in word_slices(table["text"]):
        starts, least, _ = _windows(words, p)
        if len(starts):
            turn = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            again = repeated[np.searchsorted(seeds, least[turn])]
            kept = starts[np.repeat(again, np.diff(np.append(turn, len(least))))]
            hashes.append(runs_of(words.hashes, p.least_words)[kept])
            places.append(kept + before)
        before += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(places)


def _firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the index of the first occurrence of each."""
    order = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.diff(hashes[order]) != 0
    return hashes[order[fresh]], order[fresh]


def _word_documents(table: pa.Table) -> np.ndarray:
    """Place of each document's first word among the block's words, and one past the last."""
    first = [np.zeros(1, np.int64)]
    for _, words in word_slices(table["text"]):
        first.append(words.first[1:] + first[-1][-1])
    return np.concatenate(first)


def _rebuilt(words: Words, removed: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    spaced = np.where(is_space(words.data), np.uint8(0x20), words.data)
    return join_spans(spaced, words.first, words.starts, words.ends, ~removed)


def remove_repeats(docs: DataFrame, parameters: Parameters = Parameters()) -> DataFrame:
    """Each document without the words that repeat earlier text.

    A window is ``least_words`` consecutive words of one document. A word goes
    if any window over it has the same words as a window that starts earlier:
    in a document with a smaller id, or before it in the same document. All
    windows are judged on the text as given. Returns doc_id, n_words,
    n_removed and kept_text (kept words joined by one space).

    A null or blank text has no words and an empty kept_text. Documents with a
    null id come first; of rows with the same id, the one with the smaller
    text. Other columns are ignored. An empty table gives an empty result.
    """
    p = parameters
    blocked, shards = blocks.in_blocks(docs)

    def ask_seeds(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _counted([_windows(words, p)[2] for _, words in word_slices(blocks.ordered(table)["text"])])
        return blocks.requests(key[0].as_py(), [(SEEDS, keys, counts)], shards)

    def twice(part: int, keys: np.ndarray, inverse: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, counts)[inverse] > 1

    def found(table: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        seeds, _ = _counted([_windows(words, p)[2] for _, words in word_slices(table["text"])])
        return _repeated_windows(table, seeds, blocks.answers(replies, SEEDS, bool), p)

    def ask_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        hashes, places = found(table, replies)
        keys, at = _firsts(hashes)
        documents = np.searchsorted(_word_documents(table), places[at], "right") - 1
        ids = table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        return blocks.requests(key[0].as_py(), [(WINDOWS, keys, ids[documents])], shards)

    def earliest(part: int, keys: np.ndarray, inverse: np.ndarray, ids: np.ndarray) -> np.ndarray:
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, ids)
        return least[inverse] == ids

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        hashes, places = found(table, replies)
        _, at = _firsts(hashes)
        again = np.ones(len(hashes), bool)
        again[at[blocks.answers(replies, WINDOWS, bool)]] = False
        first = _word_documents(table)
        change = np.zeros(first[-1] + 1, np.int32)
        change[places[again]] += 1
        change[places[again] + p.least_words] -= 1
        removed = np.cumsum(change[:-1]) > 0
        texts, before = [], 0
        for _, words in word_slices(table["text"]):
            texts.append(_rebuilt(words, removed[before : before + len(words.hashes)]))
            before += len(words.hashes)
        gone = np.concatenate([[0], np.cumsum(removed)])
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": np.diff(first),
            "n_removed": np.diff(gone[first]),
            "kept_text": pa.chunked_array(texts, pa.string()),
        })

    seeds = blocks.answered(blocked.groupBy("block").applyInArrow(ask_seeds, blocks.REQUEST), twice, np.uint8)
    by_block = blocked.groupBy("block")
    asked = by_block.cogroup(seeds.groupBy("block")).applyInArrow(ask_windows, blocks.REQUEST)
    windows = blocks.answered(asked, earliest, np.int64)
    return by_block.cogroup(seeds.unionAll(windows).groupBy("block")).applyInArrow(
        remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats of 20 words removed from every document, with a digest of the text that is left."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
