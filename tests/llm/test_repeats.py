import random

import pytest
from pyspark.sql import functions as F

from remitflow.llm.repeats import Parameters, remove_repeats

SPACES = " \t\n\r\x0b\x0c"


def split(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain(rows, k):
    """Word by word over documents in order of id."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = split(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - k + 1):
            window = tuple(words[i : i + k])
            if window in seen:
                gone[i : i + k] = [True] * k
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, copies, odd white space and periodic runs."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "été", "to", "x1", "the", "of"]) + rng.choice("abcdefgh") * rng.randint(0, 3)
    passages = [[word() for _ in range(rng.randint(6, 60))] for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 50))]
            a = rng.randint(0, len(p) // 2)
            parts += p[a:]
        texts.append("".join(w + rng.choice(SPACES) * rng.randint(1, 2) for w in parts))
    texts += [None, "", " \n ", "one", "a " * 70, "a b " * 40, texts[3], texts[3], "end of line"]
    return [(i * 7 % 1000, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("k,seed", [(20, 10), (8, 3)])
def test_equals_a_plain_scan(spark, rows, k, seed, monkeypatch):
    monkeypatch.setattr("remitflow.llm.blocks.BLOCK_BYTES", 4096)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("clash"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, Parameters(k, seed)).collect()}
    assert got == plain(rows, k)


def test_empty_table_and_odd_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 25, 25]
