"""Claim accounting: reconciliation, payment waterfall, recoverable money, routing.

A remittance claim carries its own lines and adjustments, so every per-claim
check here is computed inside the claim's row from the arrays of
:mod:`remitflow.operators.remit_tables` -- no join between the claim, line and
adjustment tables is needed, and nothing shuffles until a report groups.

Sample remittances repeat adjustments at claim and line level, sometimes under
other codes, so adjustments are never summed over both levels blindly: each
claim reports which level balances, and the waterfall, recoverable money and
routing use that level (claim, both, else line).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.values import amount, array_sum, money
from remitflow.operators.lookups import bounded_broadcast
from remitflow.operators.remit_tables import (
    ADJUSTMENT_FIELDS, adjustment_array, claim_parts, line_array, line_parts, line_rows, procedure_modifiers, reason_places, remark_array,
)
from remitflow.operators.segments import el, elements, first_segment, once, tagged_segments

# Patient responsibility and ordinary contractual write-downs: not recoverable.
EXCLUDED_ADJUSTMENTS = [("PR", "1"), ("PR", "2"), ("PR", "3"), ("CO", "45")]

dsum = array_sum


def is_excluded(a: Column) -> Column:
    cond = F.lit(False)
    for g, r in EXCLUDED_ADJUSTMENTS:
        cond = cond | ((a["group_code"] == g) & (a["reason_code"] == r))
    return F.coalesce(cond, F.lit(False))


def _eq(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def claim_accounts(claims: DataFrame, *more: str) -> DataFrame:
    """Claim rows with lines, adjustments, remarks and the balancing verdict; ``more`` names columns to keep."""
    parts = F.col("parts")
    clp = first_segment(F.col("claim_text"))
    # Apart from the lines, so that reports which only check sums do not read every field of a line.
    charges = F.transform(line_parts(parts), lambda li: once(
        first_segment(li), lambda svc: F.struct(amount(el(svc, 2)).alias("billed"), amount(el(svc, 3)).alias("paid"))
    ))
    x = claims.withColumn("parts", claim_parts(F.col("claim_text"))).select(
        "file_id", "txn_seq", "claim_seq", "practice_type", "txn_payer_id", *more,
        el(clp, 1).alias("claim_id"),
        el(clp, 2).alias("status"),
        amount(el(clp, 3)).alias("billed"),
        amount(el(clp, 4)).alias("paid"),
        line_array(parts).alias("lines"),
        charges.alias("charges"),
        adjustment_array(parts).alias("adjs"),
        remark_array(parts).alias("remarks"),
    )
    claim_level = F.filter("adjs", lambda a: a["level"] == "claim")
    line_level = F.filter("adjs", lambda a: a["level"] == "line")
    x = x.select(
        *[c for c in x.columns if c != "charges"],
        dsum(F.col("charges"), lambda l: l["billed"]).cast("decimal(14,2)").alias("line_billed"),
        dsum(F.col("charges"), lambda l: l["paid"]).cast("decimal(14,2)").alias("line_paid"),
        dsum(claim_level, lambda a: a["amount"]).cast("decimal(14,2)").alias("claim_adj"),
        dsum(line_level, lambda a: a["amount"]).cast("decimal(14,2)").alias("line_adj"),
    )
    gap = F.col("billed") - F.col("paid")
    x = x.select(
        "*",
        (_eq(F.col("billed"), F.col("line_billed")) & _eq(F.col("paid"), F.col("line_paid"))).alias("lines_match"),
        _eq(gap, F.col("claim_adj")).alias("claim_level_ok"),
        _eq(gap, F.col("line_adj")).alias("line_level_ok"),
        _eq(gap, F.col("claim_adj") + F.col("line_adj")).alias("both_ok"),
    )
    balanced = (
        F.when(F.col("line_level_ok"), F.lit("line"))
        .when(F.col("claim_level_ok"), F.lit("claim"))
        .when(F.col("both_ok"), F.lit("both"))
        .otherwise(F.lit("none"))
    )
    x = x.withColumn("balanced_by", balanced)
    chosen = F.filter(
        "adjs",
        lambda a: F.when(F.col("balanced_by") == "claim", a["level"] == "claim")
        .when(F.col("balanced_by") == "both", F.lit(True))
        .otherwise(a["level"] == "line"),
    )
    x = x.withColumn("chosen", chosen)
    return x.withColumn("recoverable", F.filter("chosen", lambda a: ~is_excluded(a)))


RECONCILE_COLUMNS = [
    "file_id", "claim_seq", "claim_id", "billed", "paid", "line_billed", "line_paid", "lines_match",
    "claim_adj", "line_adj", "claim_level_ok", "line_level_ok", "both_ok", "balanced_by",
]


def reconcile_claims(accounts: DataFrame) -> DataFrame:
    return accounts.select(*RECONCILE_COLUMNS)


def payment_waterfall(accounts: DataFrame) -> DataFrame:
    def by_group(groups):
        if groups is None:
            known = ["PR", "CO", "PI"]
            return dsum(
                F.col("chosen"),
                lambda a: F.when(~F.coalesce(a["group_code"].isin(*known), F.lit(False)), a["amount"]),
            )
        return dsum(F.col("chosen"), lambda a: F.when(a["group_code"].isin(*groups), a["amount"]))

    any_allowed = F.exists("lines", lambda l: l["allowed"].isNotNull())
    x = accounts.select(
        "file_id", "claim_seq", "claim_id", "billed", "paid",
        by_group(["PR"]).cast("decimal(14,2)").alias("patient"),
        by_group(["CO"]).cast("decimal(14,2)").alias("contractual"),
        by_group(["PI"]).cast("decimal(14,2)").alias("payer_initiated"),
        by_group(None).cast("decimal(14,2)").alias("other"),
        F.when(any_allowed, dsum(F.col("lines"), lambda l: l["allowed"])).cast("decimal(14,2)").alias("allowed"),
    )
    unexplained = (
        F.col("billed") - F.col("paid") - F.col("patient") - F.col("contractual")
        - F.col("payer_initiated") - F.col("other")
    )
    return x.select(
        "file_id", "claim_seq", "claim_id", "billed", "paid", "patient", "contractual",
        "payer_initiated", "other",
        unexplained.cast("decimal(14,2)").alias("unexplained"),
        "allowed",
        F.when(F.col("allowed").isNotNull(), F.col("allowed") == (F.col("paid") + F.col("patient"))).alias(
            "allowed_ok"
        ),
    )


def recoverable_adjustments(accounts: DataFrame) -> DataFrame:
    # Exploding a column by name would make Spark filter on it first and parse every claim a second time.
    x = accounts.select("file_id", "claim_seq", F.explode(F.filter("chosen", lambda a: ~is_excluded(a))).alias("a"))
    return x.select("file_id", "claim_seq", *[F.col(f"a.{c}").alias(c) for c in ADJUSTMENT_FIELDS])


def _largest(arr: Column) -> Column:
    """Element with the largest amount; ties keep the earliest (array order)."""
    def better(x: Column, best: Column) -> Column:
        return F.coalesce(x["amount"] > best["amount"], F.lit(False)) | (
            best["amount"].isNull() & x["amount"].isNotNull()
        )

    return F.aggregate(arr, F.get(arr, 0), lambda best, x: F.when(better(x, best), x).otherwise(best))


def route_denials(accounts: DataFrame, carc: DataFrame) -> DataFrame:
    """Route each claim with recoverable money to a department.

    Rules in order: a recoverable 185 goes to Credentialing/Enrollment; 16 or
    97 with any M-series remark (MA included) to Coding Review; OA-18 to
    Duplicate Review; else the reason master's department for the largest
    recoverable reason; else Unrouted.
    """
    rec = F.col("recoverable")
    # Behind a one-element explode, so that the filter does not parse the claim a second time.
    parsed = F.inline(F.array(F.struct("recoverable", "remarks", "adjs")))
    x = accounts.select("file_id", "claim_seq", "claim_id", "billed", parsed).where(F.size(rec) > 0).select(
        "file_id", "claim_seq", "claim_id", "billed",
        _largest(rec)["reason_code"].alias("primary_reason"),
        F.exists(rec, lambda a: a["reason_code"] == "185").alias("__r185"),
        (
            F.exists(rec, lambda a: a["reason_code"].isin("16", "97"))
            & F.exists("remarks", lambda r: r["remark_code"].startswith("M"))
        ).alias("__coding"),
        F.exists("adjs", lambda a: (a["group_code"] == "OA") & (a["reason_code"] == "18")).alias("__dup"),
        dsum(rec, lambda a: a["amount"]).cast("decimal(14,2)").alias("recoverable_amount"),
    )
    master = carc.select(F.col("CARC_Code").alias("primary_reason"), F.col("Route_To_Department").alias("__dept"))
    x = x.join(bounded_broadcast(master), "primary_reason", "left")
    dept = (
        F.when(F.col("__r185"), F.struct(F.lit("Credentialing/Enrollment").alias("d"), F.lit("185").alias("r")))
        .when(F.col("__coding"), F.struct(F.lit("Coding Review").alias("d"), F.lit("coding_remark").alias("r")))
        .when(F.col("__dup"), F.struct(F.lit("Duplicate Review").alias("d"), F.lit("duplicate").alias("r")))
        .when(F.col("__dept").isNotNull(), F.struct(F.col("__dept").alias("d"), F.lit("master").alias("r")))
        .otherwise(F.struct(F.lit("Unrouted").alias("d"), F.lit("none").alias("r")))
    )
    return x.withColumn("__route", dept).select(
        "file_id", "claim_seq", "claim_id", "primary_reason",
        F.col("__route.d").alias("department"),
        F.col("__route.r").alias("rule"),
        "recoverable_amount",
        "billed",
    )


ROUTE_COLUMNS = ["file_id", "claim_seq", "claim_id", "primary_reason", "department", "rule", "recoverable_amount"]


def department_workload(routed: DataFrame) -> DataFrame:
    return routed.groupBy("department").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.countDistinct("file_id").cast("bigint").alias("n_files"),
        money(F.sum("recoverable_amount")).alias("recoverable_amount"),
        money(F.coalesce(F.sum("billed"), F.lit(Decimal("0")))).alias("billed"),
    )


def denied_lines(claims: DataFrame) -> DataFrame:
    """Every service line of remittance claim rows with its own denial adjustments (maybe none)."""
    reasons = F.flatten(F.transform(tagged_segments(F.col("li"), "CAS"), lambda s: once(elements(s), lambda e: F.transform(
        reason_places(e), lambda t: F.struct(
            el(e, 1).alias("group_code"), F.get(e, t * 3 + 2).alias("reason_code"), amount(F.get(e, t * 3 + 3)).alias("amount"),
        )
    ))))
    claim_id = el(first_segment(F.col("claim_text")), 1).alias("claim_id")
    x = line_rows(claims, "file_id", "claim_seq", claim_id).withColumn("d", F.filter(reasons, lambda a: ~is_excluded(a)))
    svc, d = F.col("svc"), F.col("d")
    return x.select(
        "file_id", "claim_seq", "claim_id", "line_seq",
        F.get("comps", 1).alias("procedure_code"),
        (F.size(procedure_modifiers(F.col("comps"))) > 0).alias("has_modifier"),
        amount(el(svc, 2)).alias("billed"),
        amount(el(svc, 3)).alias("paid"),
        (F.size(d) > 0).alias("is_denied"),
        _largest(d)["reason_code"].alias("reason_code"),
        F.when(F.size(d) > 0, dsum(d, lambda a: a["amount"])).cast("decimal(14,2)").alias("denied_amount"),
    )


def denied_line_detail(lines: DataFrame, carc: DataFrame, cpt: DataFrame) -> DataFrame:
    d = lines.where("is_denied")
    reasons = carc.select(
        F.col("CARC_Code").alias("reason_code"),
        F.col("CARC_Description").alias("carc_description"),
        F.col("Denial_Type").alias("denial_type"),
    )
    procs = cpt.select(
        F.col("CPT_Code").alias("procedure_code"),
        F.col("Recovery_Potential").alias("recovery_potential"),
        F.col("Denial_Risk_Level").alias("denial_risk_level"),
    )
    return (
        d.join(bounded_broadcast(reasons), "reason_code", "left")
        .join(bounded_broadcast(procs), "procedure_code", "left")
        .select(
            "file_id", "claim_seq", "line_seq", "claim_id", "procedure_code", "has_modifier",
            "billed", "paid", "reason_code", "denied_amount", "carc_description", "denial_type",
            "recovery_potential", "denial_risk_level",
        )
    )


def modifier_denial_rates(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("procedure_code", "has_modifier")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
            F.count_if("is_denied").cast("bigint").alias("n_denied"),
            money(F.coalesce(F.sum("denied_amount"), F.lit(Decimal("0")))).alias("denied_amount"),
        )
        .select(
            "procedure_code", "has_modifier", "n_lines", "n_denied",
            (F.col("n_denied") / F.col("n_lines")).alias("denial_rate"),
            "denied_amount",
        )
    )


def _remarks_with_pairing(accounts: DataFrame, rarc: DataFrame) -> DataFrame:
    """Each sent remark with its lookup meaning, pairing verdict and paying payer ID."""
    per_remark = F.transform(
        "remarks",
        lambda r: F.struct(
            r.alias("r"),
            F.transform(
                F.filter("adjs", lambda a: a["line_seq"].eqNullSafe(r["line_seq"])),
                lambda a: a["reason_code"],
            ).alias("reasons"),
        ),
    )
    x = accounts.select("file_id", "claim_seq", "txn_seq", "txn_payer_id", F.explode(per_remark).alias("x")).select(
        "file_id", "claim_seq", "txn_seq", "txn_payer_id",
        F.col("x.r.lq_seq").alias("lq_seq"),
        F.col("x.r.remark_code").alias("remark_code"),
        F.col("x.reasons").alias("__reasons"),
    )
    lk = rarc.select(
        F.col("rarc_code").alias("remark_code"),
        F.lit(True).alias("in_lookup"),
        "rarc_type",
        "action_required",
        F.transform(F.split("common_carc_pairing", ","), lambda s: F.trim(s)).alias("__pairs"),
    )
    y = x.join(bounded_broadcast(lk), "remark_code", "left")
    usual = F.when(
        F.col("in_lookup").isNotNull() & F.col("__pairs").isNotNull(),
        F.exists("__reasons", lambda c: F.coalesce(F.array_contains("__pairs", c), F.lit(False))),
    )
    return y.select(
        "file_id", "claim_seq", "txn_seq", "txn_payer_id", "lq_seq", "remark_code",
        F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
        "rarc_type", "action_required",
        usual.alias("usual_pairing"),
    )


def enrich_remarks(accounts: DataFrame, rarc: DataFrame) -> DataFrame:
    """Each sent remark with its lookup meaning and whether it pairs with the reasons."""
    return _remarks_with_pairing(accounts, rarc).select(
        "file_id", "claim_seq", "lq_seq", "remark_code", "in_lookup", "rarc_type", "action_required",
        "usual_pairing",
    )


def remark_pairing_gaps(accounts: DataFrame, rarc: DataFrame) -> DataFrame:
    """Per paying payer ID and remark: how often the remark comes without a reason it usually pairs with.

    Only remarks the lookup knows and gives a pairing for are judged (at the
    claim or line they were sent on). A payer whose remarks often arrive with
    unrelated reasons sends inconsistent codes worth raising with it. Claims
    outside any transaction are left out.
    """
    judged = _remarks_with_pairing(accounts, rarc).where(
        F.col("txn_seq").isNotNull() & F.col("usual_pairing").isNotNull()
    )
    agg = judged.groupBy(F.col("txn_payer_id").alias("payer_id"), "remark_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_remarks"),
        F.count_if(~F.col("usual_pairing")).cast("bigint").alias("n_unpaired"),
    )
    return agg.withColumn("unpaired_share", F.col("n_unpaired").cast("double") / F.col("n_remarks").cast("double"))


# Common table expressions over the remittance tables: each claim's balancing level (rec), the adjustments
# at that level (chosen) and those that are recoverable.
BALANCED_ADJUSTMENTS_SQL = """
lb AS (SELECT file_id, claim_seq, sum(coalesce(billed, 0)) AS lb, sum(coalesce(paid, 0)) AS lp
       FROM service_lines GROUP BY ALL),
adj AS (SELECT file_id, claim_seq,
               sum(CASE WHEN level = 'claim' THEN coalesce(amount, 0) ELSE 0 END) AS ca,
               sum(CASE WHEN level = 'line' THEN coalesce(amount, 0) ELSE 0 END) AS la
        FROM claim_adjustments GROUP BY ALL),
x AS (SELECT c.file_id, c.claim_seq, c.claim_id, c.billed, c.paid,
             CAST(coalesce(lb.lb, 0) AS DECIMAL(14,2)) AS line_billed, CAST(coalesce(lb.lp, 0) AS DECIMAL(14,2)) AS line_paid,
             CAST(coalesce(adj.ca, 0) AS DECIMAL(14,2)) AS claim_adj, CAST(coalesce(adj.la, 0) AS DECIMAL(14,2)) AS line_adj
      FROM claim_payments c LEFT JOIN lb USING (file_id, claim_seq) LEFT JOIN adj USING (file_id, claim_seq)),
rec AS (SELECT file_id, claim_seq, claim_id, billed, paid, line_billed, line_paid,
               coalesce(billed = line_billed AND paid = line_paid, false) AS lines_match, claim_adj, line_adj,
               coalesce(billed - paid = claim_adj, false) AS claim_level_ok,
               coalesce(billed - paid = line_adj, false) AS line_level_ok,
               coalesce(billed - paid = claim_adj + line_adj, false) AS both_ok,
               CASE WHEN billed - paid = line_adj THEN 'line' WHEN billed - paid = claim_adj THEN 'claim'
                    WHEN billed - paid = claim_adj + line_adj THEN 'both' ELSE 'none' END AS balanced_by
        FROM x),
chosen AS (SELECT a.* FROM claim_adjustments a JOIN rec r USING (file_id, claim_seq)
           WHERE (r.balanced_by = 'claim' AND a.level = 'claim') OR r.balanced_by = 'both'
              OR (r.balanced_by IN ('line', 'none') AND a.level = 'line')),
recoverable AS (SELECT * FROM chosen
                WHERE NOT ((group_code = 'PR' AND reason_code IN ('1', '2', '3')) OR (group_code = 'CO' AND reason_code = '45'))
                   OR group_code IS NULL)
"""
