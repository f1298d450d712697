"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on pieces of
labelled texts. It reads every byte of a text in both directions, gives every
position a probability for each language, and a document gets their mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.words import slices, text_bytes
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

UNKNOWN = "und"
UNITS = 10
PIECE = 64  # bytes read in one go; the state starts anew at each piece
#: Training takes about so many documents of each language, and pieces of each.
SAMPLE_DOCUMENTS, SAMPLE_PIECES = 400, 4
STEPS, BATCH, RATE = 220, 256, 0.03


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of each piece, longest first."""
    sizes = np.diff(offsets)
    n = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), n)
    inner = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * PIECE
    length = np.minimum(sizes[text] - inner, PIECE)
    order = np.argsort(-length, kind="stable")
    return (offsets[text] + inner)[order], length[order], text[order]


class Network:
    """Two gated recurrent layers, one for each direction, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        # Columns of a layer: update gate, reset gate, candidate.
        self.weights = [draw(256, 3 * UNITS), draw(UNITS, 3 * UNITS), draw(256, 3 * UNITS), draw(UNITS, 3 * UNITS), draw(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32)]

    def _read(self, taken: list[np.ndarray], side: int, keep: list | None = None) -> list[np.ndarray]:
        """States after each of the byte columns; a column may be shorter, or later ones longer, than the one before."""
        table, inner = self.weights[2 * side : 2 * side + 2]
        state, out = np.zeros((0, UNITS), np.float32), []
        for symbols in taken:
            n = len(symbols)
            if n > len(state):
                state = np.concatenate([state, np.zeros((n - len(state), UNITS), np.float32)])
            before = state[:n]
            given, carried = table.take(symbols, 0), before @ inner
            gates = _sigmoid(given[:, : 2 * UNITS] + carried[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * carried[:, 2 * UNITS :])
            state = new + update * (before - new)
            out.append(state)
            if keep is not None:
                keep.append((symbols, before, update, reset, new, carried[:, 2 * UNITS :]))
        return out

    def _chances(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        logits = ahead @ self.weights[4][:UNITS] + back @ self.weights[4][UNITS:] + self.weights[5]
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def gradients(self, pieces: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions of equally long pieces, and its gradients, back through time."""
        n, steps = pieces.shape
        columns = list(np.ascontiguousarray(pieces.T))
        kept: tuple[list, list] = ([], [])
        ahead = self._read(columns, 0, kept[0])
        back = self._read(columns[::-1], 1, kept[1])[::-1]
        grads, loss = [np.zeros_like(w) for w in self.weights], 0.0
        outer: tuple[list, list] = ([], [])
        for a, b in zip(ahead, back, strict=True):
            wrong = self._chances(a, b)
            loss -= np.log(wrong[np.arange(n), label] + 1e-9).sum()
            wrong[np.arange(n), label] -= 1
            wrong /= n * steps
            grads[4] += np.concatenate([a, b], 1).T @ wrong
            grads[5] += wrong.sum(0)
            both = wrong @ self.weights[4].T
            outer[0].append(both[:, :UNITS])
            outer[1].append(both[:, UNITS:])
        for side in (0, 1):
            inner, later = self.weights[2 * side + 1], np.zeros((n, UNITS), np.float32)
            given = outer[side] if side == 0 else outer[side][::-1]
            for (symbols, before, update, reset, new, carried), here in zip(reversed(kept[side]), reversed(given), strict=True):
                later = later + here
                d_new = later * (1 - update) * (1 - new * new)
                d_update = later * (before - new) * update * (1 - update)
                d_reset = d_new * carried * reset * (1 - reset)
                d_inner = np.concatenate([d_update, d_reset, d_new * reset], 1)
                np.add.at(grads[2 * side], symbols, np.concatenate([d_update, d_reset, d_new], 1))
                grads[2 * side + 1] += before.T @ d_inner
                later = later * update + d_inner @ inner.T
        return loss / (n * steps), grads

    def fit(self, pieces: np.ndarray, label: np.ndarray, seed: int = 0) -> None:
        """Adam over random batches."""
        rng, mean, square = np.random.default_rng(seed), [0.0] * 6, [0.0] * 6
        for step in range(1, STEPS + 1):
            at = rng.integers(0, len(pieces), BATCH)
            _, grads = self.gradients(pieces[at], label[at])
            rate = RATE * (1 - 0.9 * step / STEPS)
            for i, g in enumerate(grads):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                self.weights[i] -= (rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; zeros for an empty one."""
        start, length, text = _pieces(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for a in range(0, len(start), 2048):
            s, n = start[a : a + 2048], length[a : a + 2048]
            columns = [data[s[: int(np.searchsorted(-n, -t))] + t] for t in range(int(n[0]))]
            ahead, back = self._read(columns, 0), self._read(columns[::-1], 1)[::-1]
            sums = np.zeros((len(s), len(self.languages)))
            for x, y in zip(ahead, back, strict=True):
                sums[: len(x)] += self._chances(x, y)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text[a : a + 2048], sums[:, k], len(total))
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def train(labelled: DataFrame, seed: int = 0) -> Network | None:
    """A network for the languages of ``labelled`` (text, lang); None if there is nothing to learn from.

    It is fitted on a bounded sample: SAMPLE_PIECES pieces of about
    SAMPLE_DOCUMENTS documents of each language, drawn by a hash of the text.
    """
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    shares = usable.groupBy("lang").count().select("lang", (F.lit(SAMPLE_DOCUMENTS) / F.col("count")).alias("share"))
    # A written table of one row per language: Spark sees that it is small and leaves the texts where they are.
    shares = materialize(shares, "languages")
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = usable.join(shares, "lang").where(draw < F.col("share"))
    places = [F.substring("text", (F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.length("text") - PIECE, F.lit(1))) + 1).cast("int"), F.lit(PIECE)) for i in range(SAMPLE_PIECES)]
    rows = sorted(tuple(r) for r in sample.select("lang", F.explode(F.array(*places)).alias("piece")).collect())
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    each = [np.flatnonzero([r[0] == lang for r in rows]) for lang in languages]
    rng = np.random.default_rng(seed)
    even = np.concatenate([rng.choice(own, SAMPLE_DOCUMENTS * SAMPLE_PIECES) for own in each])
    pieces = [rows[i][1].encode() for i in even]
    data = np.array([np.resize(np.frombuffer(p[:PIECE], np.uint8), PIECE) for p in pieces])
    network = Network(languages, seed)
    network.fit(data, np.repeat(np.arange(len(languages)), SAMPLE_DOCUMENTS * SAMPLE_PIECES), seed)
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Every document's language: doc_id, lang_pred and score (0 to 1).

    A text without a letter, or null, is `und` with score 0, as is every text
    if there is no network. Repeated rows are all labelled; other columns are
    ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            chances = [np.zeros((0, len(network.languages)))]
            for a, b in slices(offsets, 1 << 18):
                chances.append(network.predict(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            found = np.concatenate(chances)
            names = pa.array(network.languages).take(pa.array(found.argmax(1)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names, pa.array(np.clip(found.max(1), 0, 1))], ["doc_id", "lang_pred", "score"])

    legible = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # A text without letters is emptied first, so that one pass serves all rows.
    read = docs.select("doc_id", F.when(legible, F.col("text")).alias("text")).mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
    return read.withColumn("lang_pred", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(UNKNOWN))


def _third(column: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, train(docs.where(~_third())))
    return found.select("doc_id", _third().alias("held_out"), "lang_pred", "score")
