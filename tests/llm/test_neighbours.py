import numpy as np
from pyspark.sql import functions as F

from remitflow.llm.neighbours import half_footrule, nearest_neighbours, pivot_files


def frame(spark, rows, kind="float"):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], f"vec_id long, embedding array<{kind}>, rank int").repartition(6)


def by_hand(rows, n=20, every=5):
    """Every query against every other vector."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for query in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[query]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:n]
        out[int(ids[query])] = [(int(ids[i]), scores[i]) for i in order]
    return out


def found(frame, n=20, every=5):
    out = {}
    for r in sorted(nearest_neighbours(frame, F.col("vec_id") % every == 0, n).collect()):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def recall(got, want):
    pairs = {(q, v) for q, hits in want.items() for v, _ in hits}
    return len(pairs & {(q, v) for q, hits in got.items() for v, _ in hits}) / len(pairs)


def test_finds_the_true_neighbours(spark):
    """Made-up vectors: spread out ones, a third close to one point, and long ones."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[::3] = draw.normal(size=24) + 0.05 * draw.normal(size=(1000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    want, got = by_hand(rows), found(frame(spark, rows))
    assert got.keys() == want.keys() and all(len(hits) == 20 for hits in got.values())
    assert recall(got, want) >= 0.93
    exact = {(q, v): s for q, hits in want.items() for v, s in hits}
    assert all(abs(exact[q, v] - s) < 1e-12 for q, hits in got.items() for v, s in hits if (q, v) in exact)


def test_odd_rows(spark):
    """Made-up rows: nulls, zeros, other lengths and repeated ids take no part; equal vectors tie by id."""
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (5, [0.5, 0.5]), (7, [0.5, 0.5]), (6, [0.5, 0.5]), (10, [0.0, -1.0]), (2**40, [2.0, 0.1])]
    odd = [(15, None), (20, [0.0, 0.0]), (25, [1.0, None]), (30, [nan, 1.0]), (35, [inf, 1.0]), (40, [1.0]), (45, []), (None, [1.0, 1.0]), (7, [0.5, 0.5]), (6, [0.9, 0.9])]
    for kind in ("float", "double"):
        got = found(frame(spark, good + odd, kind))
        assert got.keys() == {0, 5, 10}
        assert [v for v, _ in got[0]] == [2**40, 5, 6, 7, 10]
        assert [v for v, _ in got[10]] == [0, 2**40, 5, 6, 7]


def test_no_vectors_or_queries(spark):
    assert found(frame(spark, [])) == {} == found(frame(spark, [(5, None)]))
    assert found(frame(spark, [(1, [1.0]), (2, [2.0])])) == {} == found(frame(spark, [(5, [1.0])]))


def test_footrule_distance():
    """The distance from the files equals the sum over all pivots of both orders."""
    draw = np.random.default_rng(0)
    orders = np.array([draw.permutation(12)[:5] for _ in range(50)], np.int16)
    files = pivot_files(orders, 12)

    def place(order, pivot):
        return list(order).index(pivot) if pivot in order else 5

    for a in orders:
        want = [sum(abs(place(a, p) - place(b, p)) for p in range(12)) for b in orders]
        assert (2 * half_footrule(files, a)).tolist() == want
