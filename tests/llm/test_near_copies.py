import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from remitflow.llm.graph import groups
from remitflow.llm.near_copies import Parameters, near_copies, signatures
from remitflow.llm.words import U64


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def plain(rows):
    """Classes by comparing all pairs."""
    root = {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    bags = [(d, t or "", bag(t)) for d, t in rows]
    for i, (a, text_a, x) in enumerate(bags):
        for b, text_b, y in bags[:i]:
            if text_a == text_b or (x | y) and (x & y).total() >= 0.8 * (x | y).total():
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d, _ in rows}


def test_classes_equal_comparing_all_pairs(spark):
    """Made-up texts in groups of near copies, with repeated shingles."""
    rng = random.Random(2)
    texts = [None, "", "  ", "one", "one two", "one  two", "a a a a a a a a a a", "a a a a a a a a a a a"]
    for g in range(25):
        base = [rng.choice(["x", "of", "the", f"w{rng.randint(0, 400)}"]) for _ in range(rng.randint(5, 300))]
        for _ in range(1 + (g * g) // 12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 50))):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    rows = [(i * 31 % 4999, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("band", F.lit("clash"))
    got = near_copies(docs).collect()
    want = plain(rows)
    sizes = Counter(want.values())
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == want
    assert {r.doc_id: r.class_id for r in near_copies(docs, Parameters(block=7, leaders=2)).collect()} == want
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in got)


def test_finds_all_pairs_among_texts_of_one_template(spark):
    """Made-up texts from one template, 78 % alike; some have a partner that is 82 % alike."""
    template = [f"t{i}" for i in range(183)]
    rows, want = [], {}
    for d in range(900):
        own = [f"d{d}-{i}" for i in range(21)]
        rows.append((d, " ".join(template[:90] + own + template[90:])))
        want[d] = d
        if d % 15 == 0:
            rows.append((d + 1000, " ".join(template[:90] + own[:5] + [f"e{d}-{i}" for i in range(16)] + template[90:])))
            want[d + 1000] = d
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies(docs).collect()} == want
    # The same where the family is too large for one task.
    assert {r.doc_id: r.class_id for r in near_copies(docs, Parameters(block=130, leaders=3)).collect()} == want


def test_very_long_texts_and_repeated_rows(spark):
    """Made-up texts of 60,000 words, two of them alike."""
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, long), (2, long + " and more"), (2, long + " and more"), (3, " ".join(f"x{i}" for i in range(60_000)))]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.class_size) for r in got) == [(1, 1, 3), (2, 1, 3), (2, 1, 3), (3, 3, 1)]


def test_agreement_of_signatures_is_the_weighted_similarity():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, (2, 400))
    shingle = np.arange(400, dtype=U64) * U64(7919)
    found = signatures(np.repeat([0, 1], 400), np.tile(shingle, 2), weights.ravel(), 2, 20_000)
    want = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((found[0] == found[1]).mean() - want) < 0.015


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (4, "c"), (7, "c")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.class_id), r.class_size) for r in near_copies(docs).collect())
    assert got == [("4", "4", 3), ("4", "4", 3), ("7", "4", 3), ("None", "None", 1), ("None", "None", 1)]
    assert near_copies(docs.where("false")).count() == 0


def test_groups_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 99), (None, 3)]
    got = {r.node: r.group for r in groups(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 99: 99, 100: 99}
