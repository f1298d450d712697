"""Personal data in text: certain formats, and spans that boosted trees take for personal.

E-mail addresses, IP addresses, payment cards and international phone numbers
follow strict patterns and are always reported. Looser generators propose more
spans, which may overlap: written numbers, addresses with "at" and "dot" in
words, and long mixed strings that could be credentials. Boosted trees judge
those by format and context. They learn from candidates that are confirmed, by
a strict pattern or by a word such as "token =" before them, and from refuted
ones: a wrong checksum, a word such as "order" or "commit" before them, the end
of a sentence within. Other candidates teach nothing, as they may be personal.
Candidates above their generator's threshold, set on ones kept out of training,
are reported as well. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table

# Possessive repeats and the look at the character before keep each search linear in the text.
_MAIL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?[(\[{\x20]at[)\]}\x20]\x20?", r"\x20?[(\[{\x20]dot[)\]}\x20]\x20?"
#: What each generator proposes, in the order in which overlapping spans are kept.
GENERATORS = {
    # A run of letters and digits of at least 20 characters.
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+",
    "address": rf"(?i)(?<![{_MAIL}])[{_MAIL}]++(?:@|{_AT})[A-Za-z0-9-]++(?:(?:{_DOT}|\.\x20?)[A-Za-z0-9-]++)++",
    # Anything that could be a written number of seven digits or more.
    "number": r"[0-9(](?:[\x20().\-/]{0,2}[0-9]){6,}+",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words shortly before a number that tell what it is.
CONTEXTS = {
    "calls": "phone|tel|call|mobile|fax|sms",
    "pays": "card|visa|account|iban|pay",
}
COUNTS = "order|invoice|version|page|isbn|total|year"
DIGESTS = "commit|sha|md5|hash|digest|checksum|uuid|base64|http"
ASSIGNED = r"(?:token|secret|passw|api.?key|access.?key|credential|auth)[a-z_\x20]*[\"']?\s*[:=]\s*[\"']?$"
CONTEXT_CHARS = 24
ROUNDS, DEPTH = 8, 3
#: Above so many judged candidates, those of a generator weigh less, so that a frequent form does not drown the others.
EVEN = 4_000
#: Least share of personal numbers among those above the threshold.
PRECISION = 0.98

_SPAN = "array<struct<start:long,end:long>>"
_GROUP = 64


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _grouped(items: Column) -> Column:
    """An array cut into arrays of up to 64 items; one empty array if there are none."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / _GROUP).cast("int")
    return _bound(items, lambda x: F.transform(F.sequence(F.lit(0), last), lambda g: F.slice(x, g * _GROUP + 1, _GROUP)))


def _with_overlap(items: Column, spans: Column, name: str) -> Column:
    """Each item with whether one of the spans overlaps it. Spans far from an item are passed over in groups."""
    reach = F.transform(_grouped(F.array_sort(spans)), lambda g: F.struct(
        F.array_min(F.transform(g, lambda s: s["start"])).alias("start"), F.array_max(F.transform(g, lambda s: s["end"])).alias("end"), g.alias("spans")))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    near = lambda c, groups: F.exists(groups, lambda g: F.when(meets(g, c), F.exists(g["spans"], lambda s: meets(s, c))).otherwise(False))
    return _bound(reach, lambda groups: F.transform(items, lambda c: c.withField(name, near(c, groups))))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern passes its other rules."""
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """The matches of a pattern, and the length and end of the text before each.

    The pieces between matches give their places, as the functions for regular
    expressions return none. Texts without ``needs`` are not searched.
    """
    search = text.rlike(needs)
    pieces = F.split(text, pattern, -1)
    return F.struct(
        F.when(search, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias("found"),
        F.when(search, F.transform(pieces, lambda p: F.struct(F.length(p).cast("long").alias("size"), F.right(p, F.lit(CONTEXT_CHARS)).alias("tail")))).alias("gaps"),
    )


def _placed(matches: Column) -> Column:
    """start, end, found and the text just before, for every match; code points, end exclusive.

    Ends are sums of the lengths before them: whole groups of matches first,
    then the matches of the own group. So the work grows with the matches.
    """
    steps = F.zip_with(matches["found"], F.slice(matches["gaps"], 1, F.size(matches["found"])), lambda m, g: F.length(m) + g["size"])
    total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, n: a + n)
    zero = F.array(F.lit(0).cast("long"))

    def places(groups: Column) -> Column:
        begins = F.aggregate(groups, zero, lambda a, g: F.concat(a, F.array(F.element_at(a, -1) + total(g))))
        return _bound(begins, lambda begin: F.transform(matches["found"], lambda m, i: place(groups, begin, m, i)))

    def place(groups: Column, begin: Column, found: Column, i: Column) -> Column:
        group = F.floor(i / _GROUP).cast("int")
        end = F.get(begin, group) + total(F.slice(F.get(groups, group), 1, i % _GROUP + 1))
        return F.struct((end - F.length(found)).alias("start"), end.alias("end"), found.alias("found"), F.get(matches["gaps"], i)["tail"].alias("tail"))

    return _bound(_grouped(steps), places)


def _strict(matches: Column, kind: str) -> Column:
    """Places of the matches that are valid."""
    kept = F.filter(_placed(matches), lambda m: _valid(kind, m["found"]))
    return F.transform(kept, lambda m: F.struct(m["start"], m["end"])).cast(_SPAN).alias(kind)


def _of_kind(places: Column, kind: str) -> Column:
    return F.transform(places, lambda c: c.withField("kind", F.lit(kind)))


def _spans(docs: DataFrame) -> DataFrame:
    """One row per document: strict spans of each kind, and what the generators propose, with whether a strict span overlaps it."""
    text = F.coalesce("text", F.lit(""))
    needs = {"email": "@", "phone": r"\+", "address": rf"(?i)@|{_AT}"}
    searched = F.struct(*[_matches(text, p, needs.get(k, "[0-9]")).alias(k) for k, p in {**PATTERNS, **GENERATORS}.items()])
    # Exploding one struct keeps Spark from repeating the searches in later columns.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(F.array(searched)).alias("s"))
    proposed = F.concat(*[_of_kind(_placed(F.col(f"s.{k}")), k) for k in GENERATORS])
    rows = rows.select("doc_id", "row", *[_strict(F.col(f"s.{k}"), k) for k in PATTERNS], proposed.alias("candidates"))
    return rows.withColumn("candidates", _with_overlap(F.col("candidates"), F.concat(*PATTERNS), "strict"))


def _judged(candidates: DataFrame) -> DataFrame:
    """Candidates with whether they are surely personal (``sure``) or surely not (``refuted``)."""
    digits, tail = _digits(F.col("found")), F.lower("tail")
    checksum = F.length(digits).between(16, 19) & ~F.call_function("luhn_check", digits)
    counts = tail.rlike(COUNTS) & ~tail.rlike("|".join(CONTEXTS.values()))
    hexadecimal = tail.rlike("[0-9][a-f]+$")
    refuted = {
        "number": checksum | counts | hexadecimal | F.col("found").rlike(r"^[0-9]+(?:\.[0-9]+){3}$"),
        "address": F.col("found").rlike(r"\.\x20"),
        "secret": tail.rlike(DIGESTS),
    }
    sure = F.when(F.col("kind") == "secret", tail.rlike(ASSIGNED) & ~F.col("strict")).otherwise(F.col("strict"))
    against = F.coalesce(*[F.when(F.col("kind") == k, v) for k, v in refuted.items()])
    return candidates.withColumn("sure", sure).withColumn("refuted", ~F.col("sure") & against)


def _featured(spans: DataFrame) -> DataFrame:
    """One row per candidate with its format and context as numbers. "At" and "dot" in words count as signs."""
    rows = _judged(spans.select("row", F.explode("candidates").alias("c")).select("row", "c.*"))
    form = F.when(F.col("kind") == "address", F.regexp_replace(F.regexp_replace("found", f"(?i){_AT}", "@"), f"(?i){_DOT}", ".")).otherwise(F.col("found"))
    rows = rows.withColumn("form", form)
    groups = F.filter(F.split("form", "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, F.length)
    none = F.lit(0)
    features = {
        "digits": F.length(_digits(F.col("form"))), "groups": F.size(groups), "longest": F.coalesce(F.array_max(sizes), none), "first": F.coalesce(F.get(sizes, none), none),
        "last": F.coalesce(F.try_element_at(sizes, F.lit(-1)), none), "dots": F.regexp_count("form", F.lit(r"\.")), "dashes": F.regexp_count("form", F.lit("-")),
        "brackets": F.regexp_count("form", F.lit(r"\(")), "joined": F.col("tail").rlike(r"[\p{L}_=\"]$").cast("int"),
        "length": F.length("form"), "spaces": F.regexp_count("form", F.lit(r"\x20")), "ending": F.length(F.regexp_extract("form", "[A-Za-z]*$", 0)),
        **{name: F.lower("tail").rlike(words).cast("int") for name, words in CONTEXTS.items()},
        **{k: (F.col("kind") == k).cast("int") for k in GENERATORS},
    }
    rows = rows.withColumns({f"f_{k}": v.cast("double") for k, v in features.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in features], outputCol="features").transform(rows)


def _chance(model: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    return model.transform(featured).withColumn("chance", vector_to_array("probability")[1])


def _train(featured: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees fitted on all confirmed and refuted candidates but a third, and from that third the lowest threshold of the wanted precision by generator.

    None if the candidates have one class only. A generator without a precise threshold is left out.
    """
    h = F.xxhash64("found", "row", "start")
    known = featured.where("sure OR refuted").select("kind", "features", F.col("sure").cast("double").alias("label"), (h % 3 == 0).alias("test"))
    known = materialize(known, "judged-candidates")
    counts = known.where("NOT test").groupBy("kind", "label").count().collect()
    if len({r.label for r in counts}) < 2:
        return None
    total = {k: sum(r["count"] for r in counts if r.kind == k) for k in GENERATORS}
    weight = F.coalesce(*[F.when(F.col("kind") == k, min(1.0, EVEN / max(n, 1))) for k, n in total.items()])
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, seed=0, weightCol="weight").fit(known.where("NOT test").withColumn("weight", weight))
    steps = [F.struct(F.lit(t / 20).alias("least"), F.avg(F.when(F.col("chance") >= t / 20, F.col("label"))).alias("right")) for t in range(10, 20)]
    found = _chance(model, known.where("test")).groupBy("kind").agg(F.array(*steps).alias("steps")).collect()
    precise = {r.kind: [s["least"] for s in r.steps if s["right"] is not None and s["right"] >= PRECISION] for r in found}
    return model, {k: min(v) for k, v in precise.items() if v}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document: doc_id and spans (kind, start, end) by kind and place.

    Kinds are those of PATTERNS, in that order, then those of GENERATORS for
    spans that no strict pattern reports; those overlap no other. Places count code points; the
    end is exclusive. Null counts as empty. Repeated rows are all reported and
    other columns ignored; an empty table gives an empty result.
    """
    rows = materialize(_spans(docs), "personal-spans")
    featured = _featured(rows)
    trained = _train(featured)
    found = featured.where("sure AND NOT strict")
    if trained:
        model, least = trained
        precise = reduce(Column.__or__, [(F.col("kind") == k) & (F.col("chance") >= t) for k, t in least.items()], F.lit(False))
        found = _chance(model, featured.where("NOT strict AND NOT refuted")).where(F.col("sure") | precise)
    of = lambda k: F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.struct("start", "end")))).cast(_SPAN)
    extra = found.groupBy("row").agg(*[of(k).alias(k) for k in GENERATORS])
    kinds = list(GENERATORS)
    for i, kind in enumerate(kinds[1:], 1):
        tested = _with_overlap(F.col(kind), F.concat(*kinds[:i]), "taken")
        extra = extra.withColumn(kind, F.transform(F.filter(tested, lambda s: ~s["taken"]), lambda s: F.struct(s["start"], s["end"])).cast(_SPAN))
    return rows.drop("candidates").join(extra, "row", "left").select("doc_id", F.concat(*[_tagged(k) for k in [*PATTERNS, *GENERATORS]]).alias("spans"))


def _tagged(kind: str) -> Column:
    spans = F.coalesce(F.col(kind), F.array().cast(_SPAN))
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the strict spans, and all spans of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    of = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    strict = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *[of(k) for k in PATTERNS], F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
