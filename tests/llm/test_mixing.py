from collections import defaultdict

import pytest

from remitflow.llm.mixing import mix_sources, with_domain

WEIGHTS = {"a": 3.0, "b": 1.0, "a/en": 2.0, "b/de/s0": 0.0}


def fill(budget, children):
    """Raise all unfilled children together, by weight, until the budget is used."""
    got = dict.fromkeys(children, 0.0)
    while budget > 1e-9:
        open_ = {k: w for k, (room, w) in children.items() if w > 0 and room - got[k] > 1e-9}
        if not open_:
            break
        step = min([budget / sum(open_.values()), *((children[k][0] - got[k]) / w for k, w in open_.items())])
        for k, w in open_.items():
            got[k] += step * w
        budget -= step * sum(open_.values())
    return got


def plain(leaves, budget, epochs, at=()):
    if len(at) == 3:
        return {at: budget}
    names = sorted({k[len(at)] for k in leaves if k[: len(at)] == at})
    room = lambda p: sum(v * epochs for k, v in leaves.items() if k[: len(p)] == p)
    shares = fill(budget, {n: (room((*at, n)), WEIGHTS.get("/".join((*at, n)), 1.0)) for n in names})
    return {k: v for n in names for k, v in plain(leaves, shares[n], epochs, (*at, n)).items()}


@pytest.fixture(scope="module")
def rows():
    out = []
    for d, lang, s, n in [("a", "en", "s0", 300), ("a", "en", "s1", 5), ("a", "fr", "s0", 9), ("b", "de", "s0", 20), ("b", "de", "s1", 40), ("b", "en", None, 3)]:
        out += [(len(out) + i, "w " * (1 + i % 7), d, lang, s) for i in range(n)]
    return [*out, (9001, None, "a", "en", "s0"), (9002, " ", None, None, None)]


@pytest.mark.parametrize("share", [0.05, 0.6, 1.0, 2.5, 9.0])
def test_leaves_get_what_filling_step_by_step_gives(spark, rows, share, monkeypatch):
    monkeypatch.setattr("remitflow.llm.mixing._CELL_ROWS", 40)
    leaves, size = defaultdict(int), {}
    for doc_id, text, *path in rows:
        size[doc_id] = len((text or "").split())
        if size[doc_id]:
            leaves[tuple(p or "" for p in path)] += size[doc_id]
    budget = share * sum(leaves.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    got, epochs = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in mix_sources(docs, budget, WEIGHTS, epochs=3, seed=4).collect():
        assert r.n_tokens == size[r.doc_id]
        got[(r.domain, r.lang, r.source)] += r.n_tokens
        epochs[(r.domain, r.lang, r.source)][r.epoch] += r.n_tokens
    for leaf, want in plain(leaves, min(budget, 3 * sum(leaves.values())), 3).items():
        assert want - 7 < got[leaf] <= want + 1e-3
        assert all(epochs[leaf][e] == leaves[leaf] for e in range(int(want / leaves[leaf] + 1e-6)))


def test_same_seed_same_mix_and_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    first, second = (sorted(tuple(r) for r in mix_sources(d, 300, seed=1).collect()) for d in (docs, docs.repartition(9)))
    assert first == second
    assert mix_sources(docs.where("false"), 300).count() == 0
    assert {r.domain for r in with_domain(spark.createDataFrame([("a | b",), (None,)], "text string")).collect()} == {"tables", "prose"}
