import hashlib
from collections import defaultdict

from remitflow.llm.exact_copies import exact_copies, without_copies

#: Made-up rows: one text holds a third of them, others come once or a few times.
ROWS = (
    [(i, "copied everywhere", "x") for i in range(300)]
    + [(1000 + i, f"text {i % 250}", "y") for i in range(600)]
    + [(5000, None, "z"), (5001, "", "z"), (5002, " ", None), (5003, "é" * 50_000, "z")]
)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(7)


def test_equals_a_plain_grouping(spark):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    want = {(d, max(ids), len(ids), d == max(ids), sha) for sha, ids in groups.items() for d in ids}
    for share in (0.001, 0.1, 0.9):
        got = exact_copies(frame(spark, ROWS), share).collect()
        assert len(got) == len(ROWS) and {tuple(r) for r in got} == want


def test_one_row_of_each_text_stays(spark):
    left = without_copies(frame(spark, ROWS)).collect()
    assert len(left) == len({t or "" for _, t, _ in ROWS})
    assert {r.doc_id for r in left if r.text == "copied everywhere"} == {299}


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "a", ""), (None, "b", ""), (3, "b", ""), (3, "b", "")]
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_copies(frame(spark, rows)).collect())
    assert got == [("3", "3", 3, True), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 1, True)]
    assert exact_copies(frame(spark, [])).count() == 0
    rows += [(3, "c", ""), (9, "c", ""), (3, "d", "")]
    assert sorted((str(r.doc_id), r.text) for r in without_copies(frame(spark, rows)).collect()) == [("3", "b"), ("3", "d"), ("9", "c"), ("None", "a")]
