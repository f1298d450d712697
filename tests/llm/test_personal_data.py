import random
import re
import time

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from remitflow.llm.personal_data import _train, find_personal_data

#: The patterns as a reader would write them, without care for speed.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
    }[kind]


def plain(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_strict_spans_equal_the_plain_patterns(spark):
    """Made-up addresses and numbers, whole, broken and run together."""
    rng = random.Random(9)
    parts = ["a@b.co", "x_@y-z.e.f", "@", "é", "😀", " ", "\n", ".", "-", "+", "(", ")", "255", "256", "1.2.3.4", "10.0.300.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (132) 555-1352", "+49", "7", "0", "word", "_", "%", "5500000000000004", "phone 132 555-1352 "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "7" * 30_000, "a" * 200_000, "a@b.c_d@e.f", "1." * 5000, "+1" + " " * 3000, "1 " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        strict = plain(text)
        assert [s for s in got[i] if s[0] in PLAIN] == strict
        more = [s for s in got[i] if s[0] not in PLAIN]
        assert not any(a < y and x < b for s in more for _, x, y in [*strict, *(m for m in more if m != s)] for _, a, b in [s])


def test_learns_numbers_written_another_way(spark):
    """Made-up phone numbers with and without a plus, and order numbers."""
    rng = random.Random(1)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    rows = [(i, f"phone +1 ({n(3)}) 555-{n(4)} or order {n(9)} ") for i in range(600)]
    rows += [(1000 + i, f"phone 1 ({n(3)}) 555-{n(4)} or order {n(9)} ") for i in range(4)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == ["phone"] for i in range(600)) and all(got[1000 + i] == ["number"] for i in range(4))
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_finds_a_frequent_form_that_no_strict_pattern_confirms(spark):
    """Made-up phone numbers, half of them without a country code, and order numbers."""
    rng = random.Random(2)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    rows = [(i, f"phone {'+1 ' * (i % 2)}({n(3)}) 555-{n(4)} or order {n(rng.randint(7, 14))} ") for i in range(600)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: ["phone" if i % 2 else "number"] for i in range(600)}


def test_finds_reworded_addresses_and_credentials(spark):
    """Made-up addresses, credentials, commit numbers and sentences."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    code = lambda k: "a1" + "".join(rng.choices("0123456789abcdef", k=k))
    rows = []
    for i in range(900):
        plain = f"write to {word()}.{word()}@{word()}.org or {word()} at {word()}. Then go on"
        rows.append((i, [plain, f'token = "{code(38)}" is set', f"see commit {code(30)} for it"][i % 3]))
    rows += [(1000, "write to ab.cde(at)fghij(dot)org now"), (1001, "write to ab.cde [at] fghij [dot] org"), (1002, "they met at home. Then left")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s[0] for s in got[i]] == [["email"], ["secret"], []][i % 3] for i in range(900))
    assert got[1] == [("secret", 9, 49)]
    assert got[1000] == [("address", 9, 32)] and got[1001] == [("address", 9, 36)] and got[1002] == []


def test_time_grows_with_the_numbers_in_a_text(spark):
    """Made-up texts of 5,000 and 20,000 addresses."""
    def seconds(n):
        docs = spark.createDataFrame([(1, "10.20.30.40 " * n)], "doc_id long, text string")
        start = time.monotonic()
        assert len(find_personal_data(docs).first().spans) == n
        return time.monotonic() - start

    seconds(10)
    assert seconds(20_000) < 6 * seconds(5_000)


def test_trees_learn_from_all_judged_candidates(spark):
    """Made-up candidates; those that come first in the order of their hash are all personal."""
    rows = spark.range(12_000).select(F.lit("number").alias("kind"), F.col("id").cast("string").alias("found"), F.col("id").alias("row"), F.lit(0).cast("long").alias("start"))
    rows = rows.withColumn("sure", F.xxhash64("found", "row", "start") < 0).withColumn("refuted", ~F.col("sure"))
    featured = rows.withColumn("features", array_to_vector(F.array(F.col("sure").cast("double"), F.lit(1.0))))
    model, least = _train(featured)
    assert set(least) == {"number"} and model.transform(featured).where("prediction != CAST(sure AS double)").count() == 0
