"""Word and shingle hashes of whole Arrow text columns, computed in numpy.

A word is a run of bytes other than space and the controls tab to carriage
return. All words of a column are hashed together: a running polynomial sum
over the bytes gives every word's hash from the sums at its two ends, so no
Python code runs per word. Equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)

SLICE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def is_space(data: np.ndarray) -> np.ndarray:
    """Space and the controls 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, grown as longer texts arrive."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, U64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes; see :func:`span_hashes`."""
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, U64)
    coded = data.astype(U64)
    coded += U64(1)  # so that a zero byte counts too
    coded *= powers[: len(data)]
    np.cumsum(coded, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span [start, end) of the data behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


class Words(NamedTuple):
    """The words of some texts: hash and byte span of each, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than there are texts
    data: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another and each text's start; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes each; a longer text stands alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, n)
        at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that lie at ``offsets`` in ``data``."""
    if lower:
        data = lowered(data)
    inside = ~is_space(data)
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = span_hashes(prefix_sums(data), starts, ends) if len(starts) else np.zeros(0, U64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def word_slices(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of a text column, a slice of texts at a time, with the slice's first text."""
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        yield a, hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower)


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every k neighbours, whatever text they belong to."""
    sums, inverses = polynomial(hashes)
    n = max(0, len(hashes) - k + 1)
    return mix((sums[k : k + n] - sums[:n]) * inverses[:n])


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of k words inside one text, and each text's first run.

    A text of one to k-1 words has one run: all its words.
    """
    counts = np.diff(words.first)
    runs = np.maximum(counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    ends = np.minimum(starts + k, np.repeat(words.first[1:], runs))
    sums, inverses = polynomial(words.hashes)
    return mix((sums[ends] - sums[starts]) * inverses[starts]), first


def join_spans(data: np.ndarray, first: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept spans, with the byte that stands before each but the text's first kept one.

    ``first`` numbers each text's first span, and one past the last. Spans of
    one text must have a separator of one byte or more between them.
    """
    before = np.concatenate([[0], np.cumsum(kept)])[first]
    leads = np.ones(before[-1] + 1, np.int64)
    leads[before[:-1]] = 0
    begins, closes = starts[kept] - leads[:-1], ends[kept]
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, begins, 1)
    np.subtract.at(change, closes, 1)
    sizes = np.concatenate([[0], np.cumsum(closes - begins)])
    offsets = sizes[before].astype(np.int32)
    out = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(out.tobytes()))


def polynomial(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over a row of hashes and the factors that make spans at any place comparable."""
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, U64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return sums, inverses
