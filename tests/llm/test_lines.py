import random

from pyspark.sql import functions as F

from remitflow.llm.lines import remove_copied_lines


def words(line):
    for c in "\t\r\x0b\x0c":
        line = line.replace(c, " ")
    return [w for w in line.split(" ") if w]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows, least):
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            w = words(line)
            if not w or not (w in seen or len(w) >= least and any(one_edit(w, s) for s in seen if len(s) >= least)):
                kept.append(line)
            seen.append(w)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def edited(rng, line):
    w = line.split(" ")
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        i = rng.randrange(len(w))
        w[i : i + rng.randint(0, 1)] = rng.choice([[], ["new"], ["a"]])
    return " ".join(w)


def test_equals_comparing_all_lines(spark, monkeypatch):
    """Made-up lines, many of them one or two edits apart."""
    monkeypatch.setattr("remitflow.llm.blocks.BLOCK_BYTES", 3000)
    rng = random.Random(8)
    pool = [" ".join(rng.choices("a b c dd é of".split(), k=rng.randint(1, 14))) for _ in range(60)]
    texts = ["\n".join(edited(rng, rng.choice(pool)) for _ in range(rng.randint(0, 8))) for _ in range(90)]
    texts += [None, "", "\n", "\n\n a\n", "a a a a a a\n" * 3, "a a a a a a a", texts[1], texts[1]]
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    for least in (5, 2):
        got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in remove_copied_lines(docs, least).collect()}
        assert got == plain(rows, least)
    assert remove_copied_lines(docs.where("false")).count() == 0


def test_removes_short_lines_only_if_equal(spark):
    texts = ["Read more\n\n今日は良い天気です", "read more\nRead  more\n\n今日は良い天気です\nRead", "a b c d e\na b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept_text for r in remove_copied_lines(docs).collect()} == {0: texts[0], 1: "read more\n\nRead", 2: texts[2]}
