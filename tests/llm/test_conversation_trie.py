import hashlib
import re
import zlib
from collections import defaultdict

from remitflow.llm.conversation_trie import prefix_trie

#: Made-up chat turns: one opening is shared by a third of the conversations, some turns have nulls, some ids have no family.
ROWS = (
    [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % 7} \t ok" if t else "hello there") for c in range(0, 90) for t in range(c % 6)]
    + [(c, t, "user", "the same talk") for c in range(1000, 1045) for t in range(4)]
    + [(200, None, None, "late"), (200, 3, "user", None), (200, 1, "user", "x"), (205, 0, "user", ""), (205, 0, "user", "")]
    + [(c, t, "user", "long " * 9000 if t == 11 else f"step {t}") for c in (400, 401, 402, 7) for t in range(10, 31)]
    + [(-21, 0, "user", "below zero"), (-40, 0, "user", "its family"), (None, 0, "user", "no id")]
)


def by_hand(rows):
    """The trie of some conversations, built by walking every path."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role)} {role}{text}".encode()).digest()
            turns[conv].append((turn is not None, turn or 0, digest, role, text))
    turns = {c: [t[3:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        family = c - (c % 20 if c >= 0 else -(-c % 20))
        path = tuple(turns.get(family, [])[:h] + own[h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items()
    )


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string").repartition(5)


def test_equals_walking_every_path(spark):
    want = by_hand(ROWS)
    assert len(want) > 100
    for height in (256, 1, 4):
        assert sorted(tuple(r) for r in prefix_trie(frame(spark, ROWS), height).collect()) == want


def test_no_conversations(spark):
    assert prefix_trie(frame(spark, [])).count() == 0
    assert prefix_trie(frame(spark, [(None, 1, "user", "no id")])).count() == 0


def test_pieces_of_ids_make_one_digest(spark, monkeypatch):
    monkeypatch.setattr("remitflow.llm.conversation_trie.IDS_IN_A_PIECE", 3)
    rows = [(c, 0, "user", "hi") for c in range(20, 600, 20)]
    assert sorted(tuple(r) for r in prefix_trie(frame(spark, rows)).collect()) == by_hand(rows)
