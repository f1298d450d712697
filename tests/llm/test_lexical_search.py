import math
import re
from collections import Counter

from remitflow.llm import lexical_search
from remitflow.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}

#: Made-up texts: one stands in a third of the documents, some are empty, null, very long or written in other letters.
DOCS = (
    [(1000 - i, "The same words, again and again") for i in range(60)]
    + [(i, f"word{i % 9} word{i % 5}-common x{i} " + "common " * (i % 4)) for i in range(120)]
    + [(2000, None), (2001, ""), (2002, "?! --"), (2003, "ÉTÉ été Straße 日本 word1"), (2004, "common filler " * 60_000 + "needle"), (2005, "needle"), (2005, "needle"), (None, "needle")]
)
ITEMS = [
    (1, "the SAME same words"), (2, "word1 common, word3"), (3, "Needle?"), (4, None), (5, "nowhere"), (6, "straße été 日本"),
    (None, "x17 x18"), (2, "word8"), (2, "word8"), (7, ""),
]


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def by_hand(docs, items, best=10):
    """Every item scored against every document."""
    found = [(d, Counter(terms(t))) for d, t in docs]
    found = [(d, b, b.total()) for d, b in found if b]
    n, length = len(found), sum(size for _, _, size in found)
    df = Counter(t for _, b, _ in found for t in b)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for i, asked in wanted.items():
        scores = []
        for d, bag, size in found:
            m = 10 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in asked if t in bag)
            if score:
                scores.append((-score, d is None, d))
        out += [(i, rank + 1, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:best])]
    return Counter(out)


def search(spark, docs, items, **how):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bag string").repartition(5)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    return Counter(tuple(r) for r in best_documents(docs, items, **how).collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    assert search(spark, DOCS, ITEMS) == by_hand(DOCS, ITEMS)
    assert search(spark, DOCS, ITEMS, best=3) == by_hand(DOCS, ITEMS, 3)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    assert search(spark, DOCS, ITEMS) == by_hand(DOCS, ITEMS)


def test_nothing_to_search_or_to_ask(spark):
    assert not search(spark, [], ITEMS)
    assert not search(spark, [(1, None), (2, "...")], ITEMS)
    assert not search(spark, DOCS, [])
    assert not search(spark, DOCS, [(1, None)])
