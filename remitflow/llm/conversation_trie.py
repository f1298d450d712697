"""A trie over the opening turns of conversations, with totals of every subtree.

Conversations that begin alike share the nodes of their common turns, which
shows how much text a prefix cache would save. A node is known by a key that
combines the digests of its turns, so paths never have to be walked from the
root and no task holds a subtree.

Totals go up in bands of fixed height. Inside a band every node is added to
its ancestors there in one aggregation. Bands are settled from the deepest up:
the totals of a band's topmost nodes are added to the band above. The number
of steps is the number of bands, and a node gives at most one row per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remitflow.operators.ranking import rank_rows
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

#: Levels in a band. Few conversations are longer, so one band is the usual case.
BAND_HEIGHT = 256
#: Conversations of a family start with turns of its first one.
FAMILY = 20
MOST_SHARED_TURNS = 3
#: Ids joined into one piece before a node's digest is taken.
IDS_IN_A_PIECE = 100_000

KEY = ["key_1", "key_2"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 1), the digest of its role and text, and its number of words.

    Turns go by ``turn``, null first; equal ones by their digest. Rows without a
    conv_id belong to no conversation. A long conversation is numbered by many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
    )
    return rank_rows(turns, order=[("turn", False)], tiebreak=[("digest", False)], keys=["conv_id"], row_number="place")


def shared_turns(conv_id: Column) -> Column:
    """How many opening turns a conversation takes from the first one of its family."""
    return F.crc32(conv_id.cast("string")) % (MOST_SHARED_TURNS + 1)


def rebuilt_turns(turns: DataFrame) -> DataFrame:
    """Conversations with the openings of their families: conv_id, depth, digest and n_words of every turn.

    The first turns come from the family's first conversation (fewer if it has
    fewer, none if it does not exist), the others are the conversation's own.
    Depth 0 has one row for every conversation, also for one left without turns.
    """
    first = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") <= MOST_SHARED_TURNS))
    openings = first.groupBy(F.col("conv_id").alias("family")).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "n_words"))).alias("opening"))
    own = turns.select("*", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family"), shared_turns(F.col("conv_id")).alias("shared"))
    taken = F.slice(F.coalesce("opening", F.array().cast("array<struct<place:bigint,digest:binary,n_words:int>>")), 1, F.col("shared").cast("int"))

    def turn(depth: Column, digest: Column, n_words: Column) -> Column:
        return F.struct(depth.cast("long").alias("depth"), digest.alias("digest"), n_words.cast("long").alias("n_words"))

    nothing = F.array().cast("array<struct<depth:bigint,digest:binary,n_words:bigint>>")
    head = F.concat(
        F.array(turn(F.lit(0), F.lit(b""), F.lit(0))),
        F.transform(taken, lambda t: turn(t["place"], t["digest"], t["n_words"])),
    )
    later = F.array(turn(F.col("place") - F.col("shared") + F.size(taken), F.col("digest"), F.col("n_words")))
    rows = F.concat(
        F.when(F.col("place") == 1, head).otherwise(nothing),
        F.when(F.col("place") > F.col("shared"), later).otherwise(nothing),
    )
    return own.join(openings, "family", "left").select("conv_id", F.inline(rows))


def _paths(turns: DataFrame, height: int) -> DataFrame:
    """Every conversation's nodes: conv_id, depth, band, key, the parent's key and n_words of the last turn.

    A key is the exclusive or of 128 bits drawn from each turn and its depth.
    Running keys are taken inside a band, then joined to what the bands above add up to.
    """
    drawn = [
        F.when(F.col("depth") > 0, F.xxhash64("depth", "digest")).otherwise(0).alias("own_1"),
        F.when(F.col("depth") > 0, F.xxhash64("digest", "depth")).otherwise(0).alias("own_2"),
    ]
    rows = turns.select("conv_id", "depth", F.floor(F.col("depth") / height).alias("band"), "n_words", *drawn)
    rows = materialize(rows, "rebuilt-turns")
    above = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("own_1").alias("band_1"), F.bit_xor("own_2").alias("band_2"))
    deep = bands.groupBy("conv_id").agg(F.max("band").alias("last")).where("last > 0").select("conv_id")
    starts = bands.join(deep, "conv_id", "left_semi").select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(f"band_{i}").over(above), F.lit(0)).alias(f"start_{i}") for i in (1, 2)]
    )
    within = Window.partitionBy("conv_id", "band").orderBy("depth")
    keys = [F.bit_xor(f"own_{i}").over(within).bitwiseXOR(F.coalesce(f"start_{i}", F.lit(0))).alias(f"key_{i}") for i in (1, 2)]
    keyed = rows.join(starts, ["conv_id", "band"], "left").select("conv_id", "depth", "band", "n_words", "own_1", "own_2", *keys)
    parents = [F.col(f"key_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"parent_{i}") for i in (1, 2)]
    return materialize(keyed.select("conv_id", "depth", "band", "n_words", *KEY, *parents), "trie-paths")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are first joined to pieces inside ranges of the whole order, so a node
    at which a third of all conversations end is spread over many tasks, and
    its digest is taken over few long pieces, one at a time.
    """
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("node")).select("node.*", "conv_id")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, pieces = None, [], []
        for batch in batches:
            for *key, conv_id in zip(*(batch[c].to_pylist() for c in (*KEY, "conv_id")), strict=True):
                if ids and (key != node or len(ids) == IDS_IN_A_PIECE):
                    pieces.append((*node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = key
                ids.append(conv_id)
            if pieces:
                yield _rows(pieces, [*KEY, "first", "ids"])
                pieces = []
        if ids:
            yield _rows([(*node, ids[0], ",".join(map(str, ids)))], [*KEY, "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, hashlib.sha256(), []
        for batch in batches:
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield _rows(done, [*KEY, "ends_sha256"])
                done = []
        if node is not None:
            yield _rows([(*node, state.hexdigest())], [*KEY, "ends_sha256"])

    pieces = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(joined, "key_1 long, key_2 long, first long, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digested, "key_1 long, key_2 long, ends_sha256 string")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _subtree_totals(paths: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Leaves and saved words of every node's subtree.

    A node's smallest member stands for it. The nodes that a conversation
    stands for are the last ones of its path, so running sums from the end of
    its band give what it adds to each ancestor there.
    """
    upwards = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth"))
    own = paths.join(nodes.select("conv_id", "depth", "leaf", "saved"), ["conv_id", "depth"], "left")
    added = own.select(
        "band", *KEY, F.count("saved").over(upwards).alias("n_nodes"),
        F.sum("leaf").over(upwards).alias("n_leaves"), F.sum("saved").over(upwards).alias("saved_tokens"),
    ).where("n_nodes > 0")
    last = paths.agg(F.max("band")).first()[0] or 0
    if last == 0:
        return _sums(added)
    added = materialize(added, "trie-sums")
    settled = None
    for band in range(last, -1, -1):
        rows = added.where(F.col("band") == band).select(*KEY, "n_leaves", "saved_tokens")
        if settled is not None:
            tops = settled.join(nodes.where(F.col("depth") == (band + 1) * height), KEY).select("conv_id", "n_leaves", "saved_tokens")
            rows = rows.unionByName(paths.where(F.col("band") == band).join(tops, "conv_id").select(*KEY, "n_leaves", "saved_tokens"))
        settled = materialize(_sums(rows), "trie-band")
        total = settled if band == last else total.unionByName(settled)
    return total


def prefix_trie(conversations: DataFrame, height: int = BAND_HEIGHT) -> DataFrame:
    """One row for each distinct sequence of opening turns, the empty one included.

    Conversations are rebuilt first (see :func:`rebuilt_turns`). Returns
    conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id,
    null at the root), n_convs (members), n_children, n_leaves (childless nodes
    of the subtree), saved_tokens (over the subtree, the words of each node's
    last turn times its members but one) and ends_sha256 (of the ids that end here).

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. A null role or text counts as empty, repeated rows are turns of
    their own, and an empty table gives no rows.
    """
    paths = _paths(rebuilt_turns(numbered_turns(conversations)), height)
    nodes = paths.groupBy(*KEY, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_words").alias("n_words"),
        F.max("parent_1").alias("parent_1"), F.max("parent_2").alias("parent_2"),
    )
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_1").alias("key_1"), F.col("parent_2").alias("key_2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, KEY, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaf": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_words"),
    })
    nodes = materialize(nodes, "trie-nodes")
    totals = nodes.join(_subtree_totals(paths, nodes, height), KEY).join(_end_digests(paths), KEY, "left")
    # A child's parent has one row, so the many children of one node can be split over tasks.
    parents = nodes.where("n_children > 0").select(F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"), F.col("conv_id").alias("_parent"))
    return totals.join(parents, ["parent_1", "parent_2"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("_parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return prefix_trie(read_table(spark, folder, "conversations"))
