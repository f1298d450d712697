"""Structured 835 tables: transactions, claims, lines, adjustments, remarks, PLB.

Each file's text is cut inside the file's own row (see
:mod:`remitflow.operators.segments`), then exploded. No step shuffles, so the
job scales with the number of files and the largest single file only.

Cutting, in text order:
  transaction  from an ST segment up to the next ST (``txn_seq`` from 0);
               what precedes the first ST belongs to no transaction
  header       the transaction's segments before its first CLP or SE
  claim        from a CLP up to the next CLP, PLB, SE or ST (``claim_seq``
               from 0 per file), kept as text; only the segments that a
               report reads are taken out of it and cut into elements
  line         from a segment tagged exactly SVC to the next SVC or claim end
Every row keeps (file_id, ...sequence numbers) so it traces back to its file.
Amounts are exact decimals; text that is not a plain signed decimal is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.values import amount
from remitflow.operators.segments import (
    el, element_in, elements, first_segment, first_where, has_tag, is_qualified, is_tag, last_element_in, once, scan, segment_texts,
    split_before, split_segments, starts_with_tag, tag, tagged_segments, text_before, with_text,
)

MAX_CAS_TRIPLETS = 6

HEADER_FIELDS = ["payer_id", "payer_name", "production_date", "payee_npi"]


def ensure_text(df: DataFrame) -> DataFrame:
    """Accept either a raw file listing or one already carrying ``text``."""
    return df if "text" in df.columns else with_text(df)


def transaction_texts(text: Column) -> Column:
    """Texts of the file's transactions, in order (each starts with ST)."""
    return F.filter(split_before(text, ["ST"]), lambda c: starts_with_tag(c, "ST"))


def preamble_text(text: Column) -> Column:
    """What precedes the first ST ('' when the text starts with one)."""
    first = text_before(text, ["ST"])
    return F.when(starts_with_tag(first, "ST"), F.lit("")).otherwise(first)


def header_segments(txn_text: Column) -> Column:
    """Segments of a transaction before its first CLP or SE."""
    return split_segments(text_before(txn_text, ["CLP", "SE"]))


def header_payer_id(h: Column) -> Column:
    n1pr = first_where(h, is_qualified("N1", "PR"))
    return F.coalesce(el(first_where(h, is_qualified("REF", "2U")), 2), el(n1pr, 4))


def header_summary(h: Column) -> Column:
    """Payer ID and name, production date and payee's provider number of a transaction header."""
    return F.struct(
        header_payer_id(h).alias("payer_id"),
        el(first_where(h, is_qualified("N1", "PR")), 2).alias("payer_name"),
        el(first_where(h, is_qualified("DTM", "405")), 2).alias("production_date"),
        el(first_where(h, is_qualified("N1", "PE")), 4).alias("payee_npi"),
    )


def remittances(files: DataFrame) -> DataFrame:
    """One row per ST transaction with envelope, payment, trace, payer, payee."""
    f = ensure_text(files)
    # ISA and GS of a transaction are the last ones before its ST: carry them
    # forward over the (few) chunks of the file. Only these and headers are split.
    def last_element(c: Column, name: str, i: int) -> Column:
        return el(elements(F.try_element_at(F.filter(F.split(c, "~"), has_tag(name)), F.lit(-1))), i)

    chunks = F.transform(
        split_before(F.col("text"), ["ST"]),
        lambda c: F.struct(
            last_element(c, "ISA", 13).alias("isa"), last_element(c, "GS", 6).alias("gs"),
            F.when(starts_with_tag(c, "ST"), header_segments(c)).alias("h"),
        ),
    )
    state = F.struct(F.lit(None).cast("string").alias("isa"), F.lit(None).cast("string").alias("gs"))
    out_type = "struct<isa:string,gs:string,h:array<array<string>>>"
    txns = scan(
        chunks,
        state,
        lambda s, c: F.struct(F.coalesce(c["isa"], s["isa"]).alias("isa"), F.coalesce(c["gs"], s["gs"]).alias("gs")),
        lambda s, c: F.when(
            c["h"].isNotNull(), F.array(F.struct(s["isa"].alias("isa"), s["gs"].alias("gs"), c["h"].alias("h")))
        ).otherwise(F.array().cast(f"array<{out_type}>")),
        out_type,
    )
    x = f.select("file_id", F.posexplode(txns).alias("txn_seq", "t")).select("file_id", "txn_seq", "t.isa", "t.gs", "t.h")
    h = F.col("h")
    bpr = first_where(h, is_tag("BPR"))
    n1pe = first_where(h, is_qualified("N1", "PE"))
    return x.select(
        "file_id",
        F.col("txn_seq").cast("int").alias("txn_seq"),
        F.col("isa").alias("isa_control"),
        F.col("gs").alias("gs_control"),
        el(F.get(h, 0), 2).alias("st_control"),
        amount(el(bpr, 2)).alias("paid_total"),
        el(bpr, 4).alias("payment_method"),
        el(bpr, 16).alias("payment_date"),
        el(first_where(h, is_tag("TRN")), 2).alias("trace_number"),
        el(first_where(h, is_qualified("DTM", "405")), 2).alias("production_date"),
        el(first_where(h, is_qualified("N1", "PR")), 2).alias("payer_name"),
        header_payer_id(h).alias("payer_id"),
        el(n1pe, 2).alias("payee_name"),
        el(n1pe, 4).alias("payee_npi"),
        el(first_where(h, is_qualified("REF", "TJ")), 2).alias("payee_tax_id"),
    )


def claim_rows(files: DataFrame) -> DataFrame:
    """One row per remittance claim with its text (``claim_text``), which starts with the CLP segment.

    Also carries the file's practice and listing columns and its transaction's
    payer ID, name, production date and payee, so per-claim reports need no join.
    Files become rows per transaction, and these become rows per claim, so no
    text is copied into nested arrays on its way.
    """
    f = ensure_text(files)
    listed = ["file_id", "path", "practice_type", "modified_at", "load_run"]
    is_claim = lambda p: starts_with_tag(p, "CLP")
    # With a '~' in front, piece 0 is never a claim or a header: it is what precedes them.
    cut = split_before(F.concat(F.lit("~"), F.col("text")), ["ST", "CLP", "SE"])
    # Behind a one-element explode, so that a file is cut once.
    x = f.select(*listed, F.inline(F.array(F.struct(cut.alias("pieces")))))
    # Claims are numbered per file: before a piece that is none, there are as many as its place less the others before it.
    others = F.filter(F.transform("pieces", lambda p, i: F.when(~is_claim(p), F.struct(i.alias("at"), starts_with_tag(p, "ST").alias("st")))), F.isnotnull)
    starts = F.filter(F.transform(others, lambda o, j: F.struct(o["at"], o["st"], (o["at"] - j).alias("start"))), lambda o: o["st"] | (o["at"] == 0))
    x = x.select("*", starts.alias("starts"))
    txns = F.transform("starts", lambda o, t: F.struct(
        o["start"].alias("start"),
        F.slice("pieces", o["at"] + 1, F.coalesce(F.get("starts", t + 1)["at"], F.size("pieces")) - o["at"]).alias("pieces"),
    ))
    x = x.select(*listed, F.posexplode(txns).alias("t", "txn"))
    # What precedes the first ST belongs to no transaction and has no header.
    header = F.when(F.col("t") > 0, once(split_segments(F.get("txn.pieces", 0)), header_summary))
    x = x.select(*listed, "t", "txn", header.alias("header"))
    x = x.select(*listed, "t", "header", F.col("txn.start").alias("start"), F.posexplode(F.filter("txn.pieces", is_claim)).alias("k", "claim"))
    claim = F.col("claim")
    return x.select(
        *listed, F.when(F.col("t") > 0, F.col("t") - 1).alias("txn_seq"), (F.col("start") + F.col("k")).alias("claim_seq"),
        F.when(claim.contains("~PLB"), text_before(claim, ["PLB"])).otherwise(claim).alias("claim_text"),
        *[F.col(f"header.{h}").alias(f"txn_{h}") for h in HEADER_FIELDS],
    )


CLAIM_PAYMENT_COLUMNS = [
    "file_id", "txn_seq", "claim_seq", "claim_id", "status", "billed", "paid", "patient_share",
    "plan_code", "payer_claim_ref", "patient_last", "patient_first", "member_id", "provider_npi",
    "service_from", "service_to",
]


def claim_payment_columns(text: Column) -> list[Column]:
    clp = first_segment(text)
    return [
        el(clp, 1).alias("claim_id"),
        el(clp, 2).alias("status"),
        amount(el(clp, 3)).alias("billed"),
        amount(el(clp, 4)).alias("paid"),
        amount(el(clp, 5)).alias("patient_share"),
        el(clp, 6).alias("plan_code"),
        el(clp, 7).alias("payer_claim_ref"),
        element_in(text, "NM1*QC", 3).alias("patient_last"),
        element_in(text, "NM1*QC", 4).alias("patient_first"),
        element_in(text, "NM1*QC", 9).alias("member_id"),
        element_in(text, "NM1*82", 9).alias("provider_npi"),
        last_element_in(text, "DTM*232", 2).alias("service_from"),
        last_element_in(text, "DTM*233", 2).alias("service_to"),
    ]


def claim_payments(claims: DataFrame) -> DataFrame:
    return claims.select("file_id", "txn_seq", "claim_seq", *claim_payment_columns(F.col("claim_text")))


LINE_FIELDS = [
    "line_seq", "qualifier", "procedure_code", "modifiers", "billed", "paid", "units",
    "service_date", "line_ref", "allowed",
]


def claim_parts(text: Column) -> Column:
    """The claim's text cut at every service line: part 0 is the claim's own, the others start behind the tag SVC."""
    return F.split(text, "~SVC(?=[*~]|$)")


def line_parts(parts: Column) -> Column:
    """Texts of the claim's service lines."""
    return F.slice(parts, 2, F.size(parts) - 1)


def procedure_modifiers(comps: Column) -> Column:
    """Non-empty modifiers among the components of a procedure."""
    return F.coalesce(
        F.filter(F.slice(comps, 3, F.greatest(F.size(comps) - 2, F.lit(0))), lambda m: m != ""),
        F.array().cast("array<string>"),
    )


def line_fields(li: Column, svc: Column, comps: Column) -> list[Column]:
    """A service line's values from its text, the elements of its SVC and the components of its procedure."""
    return [
        F.get(comps, 0).alias("qualifier"),
        F.get(comps, 1).alias("procedure_code"),
        procedure_modifiers(comps).alias("modifiers"),
        amount(el(svc, 2)).alias("billed"),
        amount(el(svc, 3)).alias("paid"),
        amount(el(svc, 5), 10, 2).alias("units"),
        element_in(li, "DTM*472", 2).alias("service_date"),
        element_in(li, "REF*6R", 2).alias("line_ref"),
        amount(element_in(li, "AMT*B6", 2)).alias("allowed"),
    ]


def line_array(parts: Column) -> Column:
    """The claim's service lines as array<struct> (one per SVC segment)."""
    def one(li: Column, k: Column) -> Column:
        return once(first_segment(li), lambda svc: once(F.split(el(svc, 1), ":"), lambda comps: F.struct(
            k.cast("int").alias("line_seq"), *line_fields(li, svc, comps)
        )))

    return F.transform(line_parts(parts), one)


def line_rows(claims: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per service line: the claim's columns to keep, ``line_seq`` and the line's text, SVC and procedure."""
    x = claims.select(*keep, F.posexplode(claim_parts(F.col("claim_text"))).alias("part", "li")).where("part > 0")
    x = x.withColumn("line_seq", F.col("part") - 1).drop("part").withColumn("svc", first_segment(F.col("li")))
    return x.withColumn("comps", F.split(el(F.col("svc"), 1), ":"))


def service_lines(claims: DataFrame, *more: str) -> DataFrame:
    """One row per service line; ``more`` names columns of the claim to keep."""
    keep = ["file_id", "claim_seq", *more]
    return line_rows(claims, *keep).select(*keep, "line_seq", *line_fields(F.col("li"), F.col("svc"), F.col("comps")))


def tagged_in_claim(parts: Column, name: str) -> Column:
    """Segments of one tag in a claim, in order, with their line."""
    return F.flatten(F.transform(parts, lambda p, i: F.transform(
        tagged_segments(p, name), lambda s: F.struct(elements(s).alias("e"), F.when(i > 0, i - 1).alias("line_seq"))
    )))


ADJUSTMENT_FIELDS = [
    "cas_seq", "triplet", "level", "line_seq", "group_code", "reason_code", "amount", "quantity",
]


def reason_places(e: Column) -> Column:
    """Places of a CAS segment's triplets that have a reason."""
    places = F.slice(F.array(*[F.lit(t) for t in range(MAX_CAS_TRIPLETS)]), F.lit(1), F.floor(F.size(e) / 3).cast("int"))
    return F.filter(places, lambda t: F.get(e, t * 3 + 2) != "")


def adjustment_array(parts: Column) -> Column:
    """Every non-empty reason triplet of the claim's CAS segments, in order."""
    def triplets(s: Column, k: Column) -> Column:
        e = s["e"]
        return F.transform(
            reason_places(e),
            lambda t: F.struct(
                k.alias("cas_seq"),
                t.alias("triplet"),
                F.when(s["line_seq"].isNull(), F.lit("claim")).otherwise(F.lit("line")).alias("level"),
                s["line_seq"].cast("int").alias("line_seq"),
                el(e, 1).alias("group_code"),
                F.get(e, t * 3 + 2).alias("reason_code"),
                amount(F.get(e, t * 3 + 3)).alias("amount"),
                amount(F.get(e, t * 3 + 4), 10, 2).alias("quantity"),
            ),
        )

    return F.flatten(F.transform(tagged_in_claim(parts, "CAS"), triplets))


def claim_adjustments(claims: DataFrame) -> DataFrame:
    x = claims.select("file_id", "claim_seq", F.explode(adjustment_array(claim_parts(F.col("claim_text")))).alias("a"))
    return x.select("file_id", "claim_seq", *[F.col(f"a.{c}").alias(c) for c in ADJUSTMENT_FIELDS])


def remark_array(parts: Column) -> Column:
    """LQ*HE remarks of the claim with their LQ ordinal and line ordinal."""
    def remark(s: Column, k: Column) -> Column:
        sent = (el(s["e"], 1) == "HE") & (el(s["e"], 2) != "")
        return F.when(sent, F.struct(k.alias("lq_seq"), s["line_seq"].alias("line_seq"), el(s["e"], 2).alias("remark_code")))

    return F.filter(F.transform(tagged_in_claim(parts, "LQ"), remark), F.isnotnull)


def line_remarks(claims: DataFrame) -> DataFrame:
    x = claims.select("file_id", "claim_seq", F.explode(remark_array(claim_parts(F.col("claim_text")))).alias("r"))
    return x.select("file_id", "claim_seq", "r.lq_seq", "r.line_seq", "r.remark_code")


def _plbs_of(chunk_text: Column, txn_seq: Column) -> Column:
    return F.transform(
        F.filter(F.split(chunk_text, "~"), has_tag("PLB")),
        lambda s: F.struct(txn_seq.cast("int").alias("txn_seq"), elements(s).alias("e")),
    )


def provider_balance_adjustments(files: DataFrame) -> DataFrame:
    f = ensure_text(files)
    text = F.col("text")
    plbs = F.concat(
        _plbs_of(preamble_text(text), F.lit(None)),
        F.flatten(F.transform(transaction_texts(text), lambda t, i: _plbs_of(t, i))),
    )
    x = f.select("file_id", F.posexplode(plbs).alias("plb_seq", "p"))
    e = F.col("p.e")
    n_pairs = F.greatest(F.floor((F.size(e) - 2) / 2).cast("int"), F.lit(0))
    pairs = F.filter(
        F.transform(
            F.when(n_pairs > 0, F.sequence(F.lit(0), n_pairs - 1)).otherwise(F.array().cast("array<int>")),
            lambda j: F.struct(
                j.alias("pair_seq"),
                F.get(e, j * 2 + 3).alias("code"),
                F.get(e, j * 2 + 4).alias("amt"),
            ),
        ),
        lambda r: (F.coalesce(r["code"], F.lit("")) != "") | (F.coalesce(r["amt"], F.lit("")) != ""),
    )
    y = x.select("file_id", "plb_seq", "p", F.explode(pairs).alias("r"))
    code = F.split(F.col("r.code"), ":")
    return y.select(
        "file_id",
        F.col("p.txn_seq").cast("int").alias("txn_seq"),
        F.col("plb_seq").cast("int").alias("plb_seq"),
        F.col("r.pair_seq").cast("int").alias("pair_seq"),
        el(e, 1).alias("provider_id"),
        el(e, 2).alias("period_end"),
        F.get(code, 0).alias("reason"),
        F.get(code, 1).alias("reference"),
        amount(F.col("r.amt")).alias("amount"),
    )


AUDIT_COLUMNS = ["file_id", "path", "n_segments", "n_st", "se_count_ok", "ge_ok", "iea_ok", "complete"]


def envelope_checks(text: Column) -> Column:
    """Trailer counts and control numbers of one file's text, as a struct. Only headers and trailers are cut into elements."""
    def se_ok(t: Column) -> Column:
        """Whether the first SE of a transaction counts its segments up to itself and repeats its control number."""
        at = F.array_position(F.transform(t, has_tag("SE")), True)
        se = elements(F.get(t, (at - 1).cast("int")))
        return F.coalesce((at > 0) & (el(se, 1).try_cast("int") == at) & (el(se, 2) == el(elements(F.get(t, 0)), 2)), F.lit(False))

    def checks(segs: Column) -> Column:
        last = lambda name: elements(F.try_element_at(F.filter(segs, has_tag(name)), F.lit(-1)))
        n_st = F.size(F.filter(segs, has_tag("ST")))
        ge, end = last("GE"), elements(F.try_element_at(segs, F.lit(-1)))
        txns = F.transform(transaction_texts(text), segment_texts)
        return F.struct(
            F.size(segs).alias("n_segments"),
            n_st.alias("n_st"),
            ((F.size(segs) > 0) & F.forall(txns, se_ok)).alias("se_count_ok"),  # also true without any ST
            F.coalesce((el(ge, 1).try_cast("int") == n_st) & (el(ge, 2) == el(last("GS"), 6)), F.lit(False)).alias("ge_ok"),
            F.coalesce((tag(end) == "IEA") & (el(end, 2) == el(last("ISA"), 13)), F.lit(False)).alias("iea_ok"),
        )

    return once(segment_texts(text), checks)


def audit_envelopes(files: DataFrame) -> DataFrame:
    """Trailer counts and control numbers of each file checked against headers."""
    f = ensure_text(files)
    # Behind a one-element explode, so that a filter on the checks does not repeat them.
    x = f.select("file_id", "path", F.inline(F.array(envelope_checks(F.col("text")))))
    return x.withColumn("complete", F.col("se_count_ok") & F.col("ge_ok") & F.col("iea_ok") & (F.col("n_st") > 0))
