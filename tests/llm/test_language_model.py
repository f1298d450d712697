import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from remitflow.llm.language_model import BEGIN, CONTEXT, END, score_texts


def lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def plain(rows):
    """The same model by definition: recursive mixing, one symbol at a time."""
    counts, words, docs = defaultdict(Counter), Counter(), 0
    for _, text, held_out in rows:
        if not held_out:
            docs += 1
            words.update(lower(text).split())
            s = bytes([BEGIN] * CONTEXT) + lower(text) + bytes([END])
            for i in range(CONTEXT, len(s)):
                for k in range(CONTEXT + 1):
                    counts[s[i - k : i]][s[i]] += 1

    def chance(context, symbol):
        c = counts.get(context, Counter())
        shorter = chance(context[1:], symbol) if context else 1 / 256
        return (c[symbol] + len(c) * shorter) / (c.total() + len(c)) if c else shorter

    if docs:
        words[None] = docs
    n, v, out = words.total(), len(words), {}
    for doc_id, text, held_out in rows:
        tokens = [*lower(text).split(), None]
        s = bytes([BEGIN] * CONTEXT) + lower(text) + bytes([END])
        out[doc_id] = (
            bool(held_out), len(tokens), sum(words[t] > 0 for t in tokens), n,
            pytest.approx(sum(math.log10((words[t] + 1) / (n + v + 1)) for t in tokens), rel=1e-9),
            pytest.approx(sum(math.log10(chance(s[i - CONTEXT : i], s[i])) for i in range(CONTEXT, len(s))), rel=1e-5),
        )
    return out


def test_equals_the_model_by_definition(spark, monkeypatch):
    monkeypatch.setattr("remitflow.llm.blocks.BLOCK_BYTES", 4000)
    rng = random.Random(3)
    syllables = ["an", "The", "é", "tion", "ou", "x", "ing"]
    texts = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(0, 90))) for _ in range(80)]
    texts += [None, "", " ", "\n\tzz\n", "a" * 900, texts[0], "never seen: 日本"]
    rows = [(i, t, None if i == 5 else i % 7 == 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest boolean").withColumn("score", F.lit("clash"))
    got = score_texts(docs, F.col("rest")).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == want[r.doc_id]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(True)).collect()}
    assert got[1].score == pytest.approx(-3 * math.log10(256)) and got[1].base_score == 0 and got[None].n_tokens == 1
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0
