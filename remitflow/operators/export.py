"""Render stored remittance tables back into 835 text, one interchange per transaction.

The stored tables are separate (claims, lines, adjustments, remarks, PLB,
transaction headers), so export first turns every row into the segments it
came from, each with a sort key, then gathers them: segments by claim
(file_id, claim_seq), claims and PLB segments by transaction (file_id,
txn_seq). Each gather is one grouped shuffle on keys that start with file_id
and holds at most one transaction's segments. BPR02 is recomputed as claims
paid minus provider adjustments, and SE01, GE01 and IEA01 are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEG_END = "~"

def _no_paid() -> Column:
    return F.lit(None).cast("decimal(14,2)").alias("paid")


def _txt(c: Column) -> Column:
    """A value as element text: decimals in plain notation, null as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))


def segment(*elements: Column) -> Column:
    """Elements joined by '*', trailing empty elements dropped."""
    return F.rtrim(F.concat_ws("*", *[_txt(e) for e in elements]), F.lit("*"))


def _key(line: Column, order: int | Column, seq: Column | None = None) -> Column:
    """A segment's place in its claim as one number: by line (-1: the claim's own), kind of segment, then sequence."""
    line_order = (line.cast("bigint") + 1) * 8 + order
    return line_order * (1 << 32) + (F.lit(0) if seq is None else seq)


def _placed(rows: list[tuple[Column, Column, Column]]) -> Column:
    """Segments with their place, those to keep."""
    return F.array_compact(F.array(*[F.when(keep, F.struct(key.alias("k"), seg.alias("s"))) for key, seg, keep in rows]))


def _any(*cols: Column) -> Column:
    out = None
    for c in cols:
        cond = c.isNotNull() & (c.cast("string") != "")
        out = cond if out is None else out | cond
    return out


def _claim_level_rows(claims: DataFrame) -> DataFrame:
    c = F.col
    rows = [
        (0, segment(F.lit("CLP"), c("claim_id"), c("status"), c("billed"), c("paid"), c("patient_share"),
                    c("plan_code"), c("payer_claim_ref")), F.lit(True)),
        (2, segment(F.lit("NM1"), F.lit("QC"), F.lit("1"), c("patient_last"), c("patient_first"), F.lit(""),
                    F.lit(""), F.lit(""), F.lit("MI"), c("member_id")),
         _any(c("patient_last"), c("patient_first"), c("member_id"))),
        (3, segment(F.lit("NM1"), F.lit("82"), F.lit("1"), F.lit(""), F.lit(""), F.lit(""), F.lit(""), F.lit(""),
                    F.lit("XX"), c("provider_npi")), _any(c("provider_npi"))),
        (4, segment(F.lit("DTM"), F.lit("232"), c("service_from")), c("service_from").isNotNull()),
        (5, segment(F.lit("DTM"), F.lit("233"), c("service_to")), c("service_to").isNotNull()),
    ]
    return claims.select(
        "file_id", "claim_seq", _placed([(_key(F.lit(-1), order), seg, keep) for order, seg, keep in rows]).alias("segs"),
        F.col("txn_seq"), F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(14,2)").alias("paid"),
    )


def _line_rows(lines: DataFrame) -> DataFrame:
    c = F.col
    composite = F.concat_ws(
        ":", c("qualifier"), c("procedure_code"), F.concat_ws(":", c("modifiers"))
    )
    composite = F.rtrim(composite, F.lit(":"))
    rows = [
        (0, segment(F.lit("SVC"), composite, c("billed"), c("paid"), F.lit(""), c("units")), F.lit(True)),
        (1, segment(F.lit("DTM"), F.lit("472"), c("service_date")), c("service_date").isNotNull()),
        (3, segment(F.lit("REF"), F.lit("6R"), c("line_ref")), c("line_ref").isNotNull()),
        (4, segment(F.lit("AMT"), F.lit("B6"), c("allowed")), c("allowed").isNotNull()),
    ]
    return lines.select(
        "file_id", "claim_seq", _placed([(_key(c("line_seq"), order), seg, keep) for order, seg, keep in rows]).alias("segs"),
        F.lit(None).cast("int").alias("txn_seq"), _no_paid(),
    )


def _cas_rows(adjustments: DataFrame) -> DataFrame:
    """One CAS segment per (claim, cas_seq) from its kept reason triplets."""
    trip = F.struct(
        F.col("triplet"),
        F.concat_ws("*", _txt(F.col("reason_code")), _txt(F.col("amount")), _txt(F.col("quantity"))).alias("t"),
    )
    g = adjustments.groupBy("file_id", "claim_seq", "cas_seq").agg(
        F.first("group_code").alias("group_code"),
        F.first("line_seq").alias("line_seq"),
        F.sort_array(F.collect_list(trip)).alias("trips"),
    )
    seg = segment(F.lit("CAS"), F.col("group_code"), F.concat_ws("*", F.col("trips.t")))
    key = _key(F.coalesce(F.col("line_seq"), F.lit(-1)), F.when(F.col("line_seq").isNull(), 1).otherwise(2), F.col("cas_seq"))
    return g.select(
        "file_id", "claim_seq", _placed([(key, seg, F.lit(True))]).alias("segs"), F.lit(None).cast("int").alias("txn_seq"), _no_paid(),
    )


def _remark_rows(remarks: DataFrame) -> DataFrame:
    key = _key(F.coalesce(F.col("line_seq"), F.lit(-1)), 6, F.col("lq_seq"))
    return remarks.select(
        "file_id", "claim_seq",
        _placed([(key, segment(F.lit("LQ"), F.lit("HE"), F.col("remark_code")), F.lit(True))]).alias("segs"),
        F.lit(None).cast("int").alias("txn_seq"), _no_paid(),
    )


def claim_texts(claims: DataFrame, lines: DataFrame, adjustments: DataFrame, remarks: DataFrame) -> DataFrame:
    """One row per claim: (file_id, txn_seq, claim_seq, paid, n_segments, text)."""
    rows = (
        _claim_level_rows(claims)
        .unionByName(_line_rows(lines))
        .unionByName(_cas_rows(adjustments))
        .unionByName(_remark_rows(remarks))
    )
    g = rows.groupBy("file_id", "claim_seq").agg(
        F.max("txn_seq").alias("txn_seq"),
        F.max("paid").alias("paid"),
        F.sort_array(F.flatten(F.collect_list("segs"))).alias("segs"),
    )
    return g.select(
        "file_id", "txn_seq", "claim_seq", "paid",
        F.size("segs").alias("n_segments"),
        F.concat_ws(SEG_END, F.col("segs.s")).alias("text"),
    )


def plb_texts(plb: DataFrame) -> DataFrame:
    pair = F.struct(
        F.col("pair_seq"),
        F.concat_ws(
            "*",
            F.concat_ws(":", _txt(F.col("reason")), F.col("reference")),
            _txt(F.col("amount")),
        ).alias("t"),
    )
    g = plb.groupBy("file_id", "plb_seq").agg(
        F.first("txn_seq").alias("txn_seq"),
        F.first("provider_id").alias("provider_id"),
        F.first("period_end").alias("period_end"),
        F.sum("amount").alias("amount"),
        F.sort_array(F.collect_list(pair)).alias("pairs"),
    )
    seg = F.concat_ws(
        "*", F.lit("PLB"), _txt(F.col("provider_id")), _txt(F.col("period_end")),
        F.concat_ws("*", F.transform("pairs", lambda p: p["t"])),
    )
    return g.select("file_id", "txn_seq", "plb_seq", F.coalesce(F.col("amount"), F.lit(0)).alias("amount"),
                    seg.alias("text"))


def _isa(control: Column) -> Column:
    ctl = F.lpad(F.coalesce(control, F.lit("1")), 9, "0")
    return F.concat_ws(
        "*", F.lit("ISA"), F.lit("00"), F.lit(" " * 10), F.lit("00"), F.lit(" " * 10), F.lit("ZZ"),
        F.rpad(F.lit("PAYER"), 15, " "), F.lit("ZZ"), F.rpad(F.lit("PROVIDER"), 15, " "), F.lit("250701"),
        F.lit("1200"), F.lit("^"), F.lit("00501"), ctl, F.lit("0"), F.lit("P"), F.lit(":"),
    )


def export_transactions(
    remits: DataFrame, claims: DataFrame, lines: DataFrame, adjustments: DataFrame, remarks: DataFrame,
    plb: DataFrame,
) -> DataFrame:
    """One row per transaction (claims without one get their own) with its 835 text."""
    ct = claim_texts(claims, lines, adjustments, remarks)
    pt = plb_texts(plb)
    body = ct.select(
        "file_id", "txn_seq", F.struct(F.lit(0).alias("kind"), F.col("claim_seq").alias("seq"),
                                       F.col("text").alias("text"), F.col("n_segments").alias("n")).alias("part"),
        F.col("paid").alias("paid"), F.lit(0).cast("decimal(24,2)").alias("plb"),
    ).unionByName(
        pt.select(
            "file_id", "txn_seq", F.struct(F.lit(1).alias("kind"), F.col("plb_seq").alias("seq"),
                                           F.col("text").alias("text"), F.lit(1).alias("n")).alias("part"),
            F.lit(0).cast("decimal(24,2)").alias("paid"), F.col("amount").cast("decimal(24,2)").alias("plb"),
        )
    )
    g = body.groupBy("file_id", "txn_seq").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("paid").alias("claims_paid"),
        F.sum("plb").alias("plb_total"),
    )
    h = remits.select(
        "file_id", "txn_seq", "isa_control", "gs_control", "st_control", "payment_method", "payment_date",
        "trace_number", "production_date", "payer_name", "payer_id", "payee_name", "payee_npi", "payee_tax_id",
    )
    x = g.join(h, ["file_id", "txn_seq"], "full")
    c = F.col
    total = (F.coalesce(c("claims_paid"), F.lit(0)) - F.coalesce(c("plb_total"), F.lit(0))).cast("decimal(14,2)")
    st = F.coalesce(c("st_control"), F.lit("0001"))
    header = [
        segment(F.lit("ST"), F.lit("835"), st),
        segment(F.lit("BPR"), F.lit("I"), total, F.lit("C"), c("payment_method"), *[F.lit("")] * 11,
                c("payment_date")),
        segment(F.lit("TRN"), F.lit("1"), c("trace_number")),
        segment(F.lit("DTM"), F.lit("405"), c("production_date")),
        segment(F.lit("N1"), F.lit("PR"), c("payer_name")),
        segment(F.lit("REF"), F.lit("2U"), c("payer_id")),
        segment(F.lit("N1"), F.lit("PE"), c("payee_name"), F.lit("XX"), c("payee_npi")),
        segment(F.lit("REF"), F.lit("TJ"), c("payee_tax_id")),
    ]
    parts = F.coalesce(c("parts"), F.array().cast("array<struct<kind:int,seq:int,text:string,n:int>>"))
    n_body = F.aggregate(parts, F.lit(0), lambda a, p: a + p["n"])
    n_seg = n_body + F.lit(len(header) + 1)
    body_text = F.concat_ws(SEG_END, F.transform(parts, lambda p: p["text"]))
    gs = F.coalesce(c("gs_control"), F.lit("1"))
    text = F.concat_ws(
        SEG_END,
        _isa(c("isa_control")),
        segment(F.lit("GS"), F.lit("HP"), F.lit("PAYER"), F.lit("PROVIDER"), F.lit("20250701"), F.lit("1200"), gs,
                F.lit("X"), F.lit("005010X221A1")),
        *header,
        F.when(F.size(parts) > 0, body_text),
        segment(F.lit("SE"), n_seg, st),
        segment(F.lit("GE"), F.lit("1"), gs),
        segment(F.lit("IEA"), F.lit("1"), F.lpad(F.coalesce(c("isa_control"), F.lit("1")), 9, "0")),
    )
    return x.select(
        "file_id", "txn_seq", "payer_id",
        F.size(F.filter(parts, lambda p: p["kind"] == 0)).cast("bigint").alias("n_claims"),
        total.alias("paid_total"),
        n_seg.cast("int").alias("n_segments"),
        F.concat(text, F.lit(SEG_END)).alias("text"),
    )
