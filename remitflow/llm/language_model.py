"""Scoring text with a backoff automaton over byte n-grams.

The model predicts each byte of a lower-cased text, then its end, from the
bytes before it. Witten-Bell smoothing mixes every context's counts with those
of the next shorter context. A context is a state; a byte seen after it is an
arc; a failure arc leads to the shorter context and costs the mixing weight.
One pass from left to right carries the state and adds up log-probabilities.

Counts come from all documents to learn from. A block of documents asks for
the n-grams and words that it holds, so each task builds only the part of the
automaton that its own texts can reach, which scores them as the whole would.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import blocks
from remitflow.llm.words import U64, hash_words, lowered, slices, text_bytes
from remitflow.sources.tables import read_table

CONTEXT = 5  # bytes that predict the next one
BEGIN, END = 0xFE, 0xFF  # bytes that no UTF-8 text holds
WORDS, GRAMS = 0, 1
_END_WORD = U64(1)
_SPREAD = 0x9E3779B97F4A7D  # odd: multiplying by it permutes 56-bit numbers
_GATHER = pow(_SPREAD, -1, 1 << 56)
_LOW = U64((1 << 56) - 1)
_LANE = 256  # symbols scored in one lane; lanes of a text run side by side
_SHARE = np.dtype([("seen", "<f4"), ("rest", "<f4")])


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each between CONTEXT begin marks and an end mark, and where each starts."""
    starts = offsets + np.arange(len(offsets)) * (CONTEXT + 1)
    out = np.full(starts[-1], BEGIN, np.uint8)
    out[starts[1:] - 1] = END
    out[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1] + CONTEXT, np.diff(offsets))] = lowered(data)
    return out, starts


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The context before each symbol from the CONTEXT-th on, and the symbol itself, in one number."""
    n = len(symbols) - CONTEXT
    grams = np.zeros(max(n, 0), U64)
    for j in range(CONTEXT + 1):
        grams <<= U64(8)
        grams |= symbols[j : j + n]
    return grams


def _text_slices(texts: pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets, limit):
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(inverse, counts, len(distinct)).astype(np.uint32)


def _counts(texts: pa.ChunkedArray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Distinct words and distinct longest n-grams of some texts, with their counts."""
    words, grams = [(np.full(1, _END_WORD), np.full(1, len(texts)))], [(np.zeros(0, U64), np.zeros(0, np.int64))]
    for _, data, offsets in _text_slices(texts):
        words.append(np.unique(hash_words(data, offsets, lower=True).hashes, return_counts=True))
        symbols, starts = _symbols(data, offsets)
        predicted = np.ones(len(symbols), bool)
        predicted[(starts[:-1, None] + np.arange(CONTEXT)).ravel()] = False
        grams.append(np.unique(_packed(symbols)[predicted[CONTEXT:]], return_counts=True))
    return tuple(_summed(*map(np.concatenate, zip(*parts, strict=True))) for parts in (words, grams))


def _key(context: np.ndarray, length: int, symbol: np.ndarray) -> np.ndarray:
    """One number for a context and a symbol; those of one context are neighbours, and contexts are spread evenly."""
    tagged = context | U64(length << 48)
    return ((tagged * U64(_SPREAD)) & _LOW) << U64(8) | symbol


def _orders(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the n-grams of every order, from those of the longest."""
    parts = []
    for length in range(CONTEXT + 1):
        short, n = _summed(grams & U64((1 << 8 * (length + 1)) - 1), counts)
        parts.append((_key(short >> U64(8), length, short & U64(0xFF)), n))
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    return keys[order], counts[order]


class Asked(NamedTuple):
    words: np.ndarray
    word_counts: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray


def _asked(table: pa.Table) -> Asked:
    """What a block asks about: all that its texts hold, with counts from those to learn from."""
    learn = pc.invert(table["held_out"])
    known, other = _counts(table.filter(learn)["text"]), _counts(table.filter(table["held_out"])["text"])
    words, grams = (
        _summed(np.concatenate([k[0], o[0]]), np.concatenate([k[1], np.zeros(len(o[1]))])) for k, o in zip(known, other, strict=True)
    )
    return Asked(*words, *_orders(*grams))


def _totals_and_shares(part: int, keys: np.ndarray, inverse: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A word's count; an n-gram's share of its context, and the share that the context leaves to shorter ones."""
    totals = np.bincount(inverse, counts, len(keys))
    if part == WORDS:
        return totals.astype(np.int64)[inverse]
    turn = np.flatnonzero(np.concatenate([[True], np.diff(keys >> U64(8)) != 0]))
    sizes = np.diff(np.append(turn, len(keys)))
    kinds = np.repeat(np.add.reduceat(totals > 0, turn, dtype=np.int64), sizes)
    whole = np.repeat(np.add.reduceat(totals, turn), sizes) + kinds
    shares = np.zeros(len(keys), _SHARE)
    shares["seen"] = totals / np.maximum(whole, 1)
    shares["rest"] = np.where(whole > 0, kinds / np.maximum(whole, 1), 1)
    return shares[inverse]


class Automaton:
    """States, arcs and failure arcs built from the n-grams of some texts and their shares."""

    def __init__(self, keys: np.ndarray, shares: np.ndarray) -> None:
        tagged = ((keys >> U64(8)) * U64(_GATHER)) & _LOW
        lengths, contexts = (tagged >> U64(48)).astype(np.int64), tagged & U64((1 << 48) - 1)
        learnt = shares["rest"] < 1
        learnt |= shares["seen"] > 0
        # Shorter contexts come first, so state 0 is the empty one.
        self.states = np.unique(np.append(tagged[learnt], U64(0)))
        fail_log = np.zeros(len(self.states))
        at = np.searchsorted(self.states, tagged[learnt])
        fail_log[at] = np.log10(shares["rest"][learnt])
        self.fail_log = fail_log
        self.fail = np.zeros(len(self.states), np.int64)
        state_lengths, state_contexts = (self.states >> U64(48)).astype(np.int64), self.states & U64((1 << 48) - 1)
        for length in range(1, CONTEXT + 1):
            own = state_lengths == length
            self.fail[own] = self._state(state_contexts[own], length - 1)
        arcs, values, goes = [], [], []
        symbols = keys & U64(0xFF)
        for length in range(CONTEXT + 1):
            own = (lengths == length) & (shares["seen"] > 0)
            state, symbol = self._exact(contexts[own], length), symbols[own].astype(np.int64)
            share = shares["seen"][own].astype(float)
            if length == 0:
                rest = 10 ** fail_log[0]
                whole = np.full(256, rest / 256)
                whole[symbol] += share
                state, symbol, chance = np.zeros(256, np.int64), np.arange(256), whole
            else:
                shorter = np.searchsorted(arcs[-1], self.fail[state] << 8 | symbol)
                chance = share + 10 ** fail_log[state] * values[-1][shorter]
            order = np.argsort(state << 8 | symbol)
            state, symbol, chance = state[order], symbol[order], chance[order]
            arcs.append(state << 8 | symbol)
            values.append(chance)
            longer = (self.states[state] & U64((1 << 48) - 1)) << U64(8) | symbol.astype(U64)
            goes.append(self._state(longer, min(length + 1, CONTEXT)))
        self.arcs, self.goes = np.concatenate(arcs), np.concatenate(goes)
        self.logs = np.log10(np.concatenate(values))

    def _exact(self, contexts: np.ndarray, length: int) -> np.ndarray:
        return np.searchsorted(self.states, contexts | U64(length << 48))

    def _state(self, contexts: np.ndarray, length: int) -> np.ndarray:
        """State of the longest known ending, of ``length`` bytes at most, of each context."""
        found = np.zeros(len(contexts), np.int64)
        open_ = np.arange(len(contexts))
        for short in range(length, 0, -1):
            wanted = (contexts[open_] & U64((1 << 8 * short) - 1)) | U64(short << 48)
            at = np.minimum(np.searchsorted(self.states, wanted), len(self.states) - 1)
            hit = self.states[at] == wanted
            found[open_[hit]] = at[hit]
            open_ = open_[~hit]
        return found

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of each text. Lanes of one text start in the state that the text before them leads to."""
        symbols, starts = _symbols(data, offsets)
        sizes = np.diff(starts) - CONTEXT
        lanes = -(-sizes // _LANE)
        text = np.repeat(np.arange(len(sizes)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = starts[text] + CONTEXT + number * _LANE
        left = np.minimum(sizes[text] - number * _LANE, _LANE)
        order = np.argsort(-left, kind="stable")
        begin, left, text = begin[order], left[order], text[order]
        context = np.zeros(len(begin), U64)
        for j in range(CONTEXT, 0, -1):
            context = context << U64(8) | symbols[begin - j]
        state, total = self._state(context, CONTEXT), np.zeros(len(begin))
        for step in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -step))
            symbol, going = symbols[begin[:n] + step].astype(np.int64), np.arange(n)
            while len(going):
                wanted = state[going] << 8 | symbol[going]
                at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
                hit = self.arcs[at] == wanted
                done, arc, going = going[hit], at[hit], going[~hit]
                total[done] += self.logs[arc]
                state[done] = self.goes[arc]
                total[going] += self.fail_log[state[going]]
                state[going] = self.fail[state[going]]
        return np.bincount(text, total, len(sizes))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens (all tokens of the training texts),
    base_score (add-one word probabilities) and score (the n-gram automaton's
    probability of all bytes and the end). A-Z count as lower case. A null text
    counts as empty and a null ``held_out`` as false. Other columns are
    ignored; repeated rows are all scored. With nothing to learn from, every
    symbol is equally likely.
    """
    blocked, shards = blocks.in_blocks(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        a = _asked(table)
        return blocks.requests(key[0].as_py(), [(WORDS, a.words, a.word_counts), (GRAMS, a.grams, a.gram_counts)], shards)

    def count(table: pa.Table) -> pa.Table:
        known = [np.bincount(i, n) for part, _, _, i, n in blocks.gathered(table, np.uint32) if part == WORDS]
        return pa.table({"tokens": [int(sum(k.sum() for k in known))], "kinds": [int(sum((k > 0).sum() for k in known))]})

    def score(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        a = _asked(table)
        totals = blocks.answers(replies, WORDS, np.int64)
        automaton = Automaton(a.grams, blocks.answers(replies, GRAMS, _SHARE))
        end = totals[np.searchsorted(a.words, _END_WORD)]
        scores, tokens, known, logs = [], [], [], []
        for _, data, offsets in _text_slices(table["text"]):
            scores.append(automaton.score(data, offsets))
            words = hash_words(data, offsets, lower=True)
            found = totals[np.searchsorted(a.words, words.hashes)]
            tokens.append(np.diff(words.first) + 1)
            for out, value, last in ((known, found > 0, end > 0), (logs, np.log10(found + 1), np.log10(end + 1))):
                sums = np.concatenate([[0], np.cumsum(value)])[words.first]
                out.append(np.diff(sums) + last)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.concatenate(tokens),
            "n_known": np.concatenate(known), "logs": np.concatenate(logs), "score": np.concatenate(scores),
        })

    asked = blocked.groupBy("block").applyInArrow(ask, blocks.REQUEST)
    replies = blocks.answered(asked, _totals_and_shares, np.uint32)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocked.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, logs double, score double"
    )
    totals = asked.groupBy("shard").applyInArrow(count, "tokens long, kinds long").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("train_tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds")
    )
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("kinds") + 1)
    return scored.crossJoin(F.broadcast(totals)).select(  # totals is one row
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood, under a model of six sevenths of them."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(read_table(spark, folder, "documents"), seventh == 2)
