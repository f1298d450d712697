import random

import numpy as np
from pyspark.sql import functions as F

from remitflow.llm.leaks import _common, find_leaks
from remitflow.llm.words import U64


def test_common_subsequences_equal_the_usual_table():
    rng = np.random.default_rng(4)
    a, b = rng.integers(1, 6, (40, 48)), rng.integers(1, 6, (40, 70))
    a[:, 30:][::2], b[:, 50:][::3] = 0, 0
    for x, y, got in zip(a, b, _common(a.astype(U64), b.astype(U64))):
        x, y = x[x > 0], y[y > 0]
        row = [0] * (len(y) + 1)
        for i in x:
            new = [0]
            for j, w in enumerate(y):
                new.append(row[j] + 1 if i == w else max(row[j + 1], new[j]))
            row = new
        assert got == row[-1]


def test_finds_planted_passages_and_leaves_others(spark):
    """Made-up questions, copied or reworded inside made-up documents."""
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "and", "in", f"w{rng.randint(0, 3000)}", f"w{rng.randint(0, 3000)}"])
    items = [[word() for _ in range(rng.randint(12, 110))] for _ in range(40)]
    rows, planted = [], set()
    for d in range(400):
        text = [word() for _ in range(rng.randint(0, 500))]
        if d % 4 == 0:
            item = rng.randrange(40)
            leak = list(items[item])
            if d % 8 == 0:
                for _ in range(len(leak) // 12):
                    leak[rng.randrange(len(leak))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," * rng.randint(0, 1) for w in leak]
            planted.add((d, item))
        rows.append((d, " ".join(text)))
    rows += [(900, None), (901, ""), (None, "the of"), (902, "the of and in " * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([*enumerate(" ".join(i) for i in items), (50, None), (51, ""), (0, " ".join(items[0]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == planted
    assert find_leaks(docs.where("false"), benchmark).count() == 0
    assert find_leaks(docs, benchmark.where("false")).count() == 0


def test_finds_passages_that_many_documents_hold(spark):
    """Made-up passages: one in a third of the documents, whole or with words changed, and two of common words only."""
    rng = random.Random(3)
    common = [f"c{i}" for i in range(12)]
    word = lambda: rng.choice([rng.choice(common), f"w{rng.randint(0, 5000)}", f"w{rng.randint(0, 5000)}"])
    hot, usual, short = [f"w{rng.randint(0, 5000)}" for _ in range(40)], rng.choices(common, k=45), ["c1", "c1", "c2", "c2", "c1"]
    for n in (9, 300):
        rows, planted = [], set()
        for d in range(n):
            text = [word() for _ in range(rng.randint(100, 300))]
            for item, words, turn in ((0, hot, 0), (1, usual, 1), (2, short, 2)):
                if d % 3 == turn:
                    leak = list(words)
                    if item == 0 and d % 2:
                        leak[4:30:5] = ["changed"] * 6
                    at = rng.randint(0, len(text))
                    text[at:at] = leak
                    planted.add((d, item))
            rows.append((d, " ".join(text)))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((hot, usual, short))], "item_id long, text string")
        assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == planted
