"""Looking up hashed keys across a whole corpus, a block of documents at a time.

Documents are dealt into blocks of bounded size by a hash of their id. Each
block asks about its distinct keys once, as sorted arrays cut into shards.
Every shard combines what all blocks sent for its keys and answers each block
in the order it asked. A key that a third of all documents hold costs one
entry per block, so no key makes a large group, and Spark shuffles a few
packed rows instead of one row per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.words import U64

BLOCK_BYTES = 12 << 20

REQUEST = "shard int, block int, part int, keys binary, notes binary"
REPLY = "block int, shard int, part int, answer binary"
_REPLY_TYPES = pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("part", pa.int32()), ("answer", pa.binary())])
_REQUEST_TYPES = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("notes", pa.binary())])


def in_blocks(docs: DataFrame, *more: Column, block_bytes: int | None = None) -> tuple[DataFrame, int]:
    """The documents' id and text with the number of the block each belongs to, and how many blocks there are.

    Rows with the same id share a block; a null id counts as an id of its own.
    There are several blocks for each core even where all are small.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(total // (block_bytes or BLOCK_BYTES), 4 * docs.sparkSession.sparkContext.defaultParallelism) + 1
    return docs.select("doc_id", "text", *more, F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block")), n


def ordered(table: pa.Table) -> pa.Table:
    """A block's documents by id (null first), equal ids by text, so that order means the same in every run."""
    if table.num_rows < 2:
        return table
    keys = [("doc_id", "ascending")]
    ids = table.column("doc_id").combine_chunks()
    if len(ids.unique()) < len(ids):
        keys.append(("text", "ascending"))
    order = pa.compute.sort_indices(table, sort_keys=keys, null_placement="at_start")
    return table.take(order)


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's keys begin in a sorted array; shards are equal ranges of the key space.

    Keys that differ only in the last eight bits share a shard.
    """
    width = ((1 << 64) // shards // 256 + 1) * 256
    bounds = np.array([i * width for i in range(1, shards)], U64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def requests(block: int, asked: Iterable[tuple[int, np.ndarray, np.ndarray]], shards: int) -> pa.Table:
    """Rows that carry sorted distinct keys and a note on each; ``asked`` has (part, keys, notes)."""
    rows = []
    for part, keys, notes in asked:
        cuts = shard_cuts(keys, shards)
        rows += [
            (s, block, part, keys[a:b].tobytes(), notes[a:b].tobytes())
            for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
        ]
    return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(list(zip(*rows, strict=True)) or [[]] * 5, _REQUEST_TYPES, strict=True)], schema=_REQUEST_TYPES)


def gathered(table: pa.Table, note_type: np.dtype | str) -> Iterator[tuple[int, dict[str, list], np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of one shard: its rows, distinct keys, and each entry's key number and note."""
    rows = table.to_pydict()
    for part in sorted(set(rows["part"])):
        own = {c: [v for v, p in zip(values, rows["part"], strict=True) if p == part] for c, values in rows.items()}
        keys = np.frombuffer(b"".join(own["keys"]), U64)
        order = np.argsort(keys)
        fresh = np.ones(len(keys), bool)
        fresh[1:] = np.diff(keys[order]) != 0
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = np.cumsum(fresh) - 1
        yield part, own, keys[order[fresh]], inverse, np.frombuffer(b"".join(own["notes"]), note_type)


def answered(asked: DataFrame, answer: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray], note_type: np.dtype | str) -> DataFrame:
    """Answers to the blocks' requests.

    ``answer(part, keys, inverse, notes)`` gets what all blocks sent for one
    shard: the distinct keys in order, and for each entry the number of its key
    and its note. It returns one value per entry.
    """
    def shard(table: pa.Table) -> pa.Table:
        out: list[tuple] = []
        for part, rows, keys, inverse, notes in gathered(table, note_type):
            sizes = [len(k) // 8 for k in rows["keys"]]
            values = answer(part, keys, inverse, notes)
            ends = np.cumsum(sizes)
            out += [(b, s, part, values[e - n : e].tobytes()) for b, s, n, e in zip(rows["block"], rows["shard"], sizes, ends, strict=True)]
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), _REPLY_TYPES, strict=True)], schema=_REPLY_TYPES)

    return asked.groupBy("shard").applyInArrow(shard, REPLY)


def answers(replies: pa.Table, part: int, kind: np.dtype | str) -> np.ndarray:
    """One part's answers to a block, in the order of the keys it asked about."""
    own = sorted((s, a) for s, p, a in zip(replies["shard"].to_pylist(), replies["part"].to_pylist(), replies["answer"].to_pylist(), strict=True) if p == part)
    return np.frombuffer(b"".join(a for _, a in own), kind)
