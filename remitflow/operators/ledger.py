"""The posting ledger: every remitted claim posted once, and what follows from it.

A file delivered again with the same bytes posts nothing new. A claim's
postings are ordered like the versions of the claims loader. The current one
is the last that is not a reversal; money paid adds up over all of them, so a
reversal takes back what it reverses.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow import AS_OF
from remitflow.functions.values import array_sum, is_plain_decimal, money, parse_loose_date
from remitflow.operators import scoring
from remitflow.operators.accounting import BALANCED_ADJUSTMENTS_SQL, claim_accounts, is_excluded
from remitflow.operators.loader import VERSION_ORDER, claim_records
from remitflow.operators.remit_tables import claim_payment_columns, claim_rows
from remitflow.operators.segments import el, first_segment
from remitflow.sources.files import accepted_files

REVERSAL = "22"
DENIED = "4"


def first_deliveries(listing: DataFrame) -> DataFrame:
    """file_id of every accepted file, without files whose bytes had arrived before."""
    arrival = F.struct("modified_at", "file_id")
    content = F.sha2(F.coalesce("content", F.lit(b"")), 256)
    return accepted_files(listing).groupBy(content.alias("digest")).agg(F.min(arrival).alias("first")).select("first.file_id")


def postings(listing: DataFrame) -> DataFrame:
    """One row for each claim payment of every file's first delivery.

    ``excluded`` is the patient's share and the ordinary write-down at the
    level that balances the claim, ``patient`` the former alone. ``loadable`` tells whether the claims loader
    accepts the claim's charge.
    """
    charge = el(first_segment(F.col("claim_text")), 3)
    loadable = (F.coalesce(charge, F.lit("")) == "") | is_plain_decimal(charge)
    posted = claim_accounts(
        claim_rows(listing).withColumn("loadable", loadable),
        "path", "modified_at", "load_run", "txn_production_date", "txn_payee_npi", "loadable",
    )
    excluded = array_sum(F.filter("chosen", is_excluded), lambda a: a["amount"])
    patient = array_sum(F.filter("chosen", lambda a: is_excluded(a) & (a["group_code"] == "PR")), lambda a: a["amount"])
    return posted.select(
        *VERSION_ORDER, "txn_seq", F.coalesce("claim_id", F.lit("")).alias("claim_id"), "status", F.col("billed").alias("charge"),
        F.coalesce("paid", F.lit(Decimal("0.00"))).alias("paid"), excluded.alias("excluded"), patient.alias("patient"),
        "loadable", "txn_payer_id", "txn_payee_npi", "txn_production_date", "lines",
    ).join(first_deliveries(listing), "file_id", "left_semi")


def posting_order() -> Column:
    return F.struct(*VERSION_ORDER)


def _standing_order() -> Column:
    """A posting's place in the order, null for a reversal, which is never the current one."""
    return F.when(~F.col("status").eqNullSafe(F.lit(REVERSAL)), posting_order())


def net_recoverable_balances(posted: DataFrame) -> DataFrame:
    """Per claim: what is still recoverable after payments, patient share and ordinary write-downs.

    Everything combines before the shuffle, so a claim ID that holds a third
    of all postings sends one row per task.
    """
    current = F.max_by(F.struct("status", "charge", "excluded"), _standing_order())
    claims = posted.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_postings"), F.sum("paid").alias("paid"), current.alias("now")
    )
    return claims.select(
        "claim_id", "n_postings", "now.status", F.col("now.charge").cast("decimal(14,2)").alias("charge"),
        F.col("paid").cast("decimal(18,2)").alias("paid"), F.col("now.excluded").cast("decimal(18,2)").alias("excluded"),
        (F.col("now.charge") - F.col("paid") - F.col("now.excluded")).cast("decimal(18,2)").alias("recoverable"),
    )


def current_lines(posted: DataFrame) -> DataFrame:
    """Service lines of every claim's current posting. Postings without a claim ID have none."""
    named = posted.where(F.col("claim_id") != "")
    current = named.groupBy("claim_id").agg(F.max_by(F.struct("file_id", "claim_seq"), _standing_order()).alias("now"))
    rows = named.join(current.select("now.file_id", "now.claim_seq"), ["file_id", "claim_seq"], "left_semi")
    return rows.select(
        "file_id", "claim_seq", "claim_id", F.col("txn_payer_id").alias("payer_id"), F.col("txn_payee_npi").alias("payee_npi"), F.inline("lines")
    )


def lower_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """For each group and distinct value: n_alike (rows of the group) and usual (their lower median).

    The median comes from counts per distinct value, which combine before the
    shuffle, so no task gathers the rows of a group.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select(group, value, F.sum("n").over(upto).alias("_upto"), F.sum("n").over(whole).alias("n_alike"))
    reached = F.when(F.col("_upto") * 2 >= F.col("n_alike"), F.col(value))
    return placed.withColumn("usual", F.min(reached).over(whole)).drop("_upto")


def underpaid_lines(posted: DataFrame) -> DataFrame:
    """Lines for which a payer allowed less than it usually allows the same provider for the same service."""
    wanted = (F.col("allowed") > 0) & F.col("billed").isNotNull() & F.col("procedure_code").isNotNull()
    alike = F.struct("payer_id", "payee_npi", "qualifier", "procedure_code", "modifiers", "units")
    lines = current_lines(posted).where(wanted).withColumn("alike", alike)
    # Only amounts below the usual one are joined: each holds less than half of its group.
    low = lower_median(lines, "alike", "allowed").where(F.col("usual") > F.col("allowed"))
    found = lines.join(low, ["alike", "allowed"]).withColumn(
        "shortfall", (F.least("usual", "billed") - F.col("allowed")).cast("decimal(14,2)")
    )
    return found.where(F.col("shortfall") > 0).select(
        "file_id", "claim_seq", "line_seq", "claim_id", "payer_id", "payee_npi", "procedure_code", "units", "billed", "allowed",
        "n_alike", F.col("usual").alias("usual_allowed"), "shortfall",
    )


def backtest_recovery_estimates(
    posted: DataFrame, listing: DataFrame, carc: DataFrame, cpt: DataFrame, rules: DataFrame
) -> DataFrame:
    """What the reports would have predicted for denied claims, against what payers paid on them later.

    Each claim is scored as it stood at its first denial that the loader
    accepts. Only postings after that one count as the answer, and none of
    them reaches the prediction.
    """
    named = posted.where(F.col("claim_id") != "")
    denial = F.when((F.col("status") == DENIED) & F.col("loadable"), posting_order())
    first = named.groupBy("claim_id").agg(F.min(denial).alias("denial")).where(F.col("denial").isNotNull())
    answers = named.join(first, "claim_id").where(posting_order() > F.col("denial")).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_later"), F.sum("paid").alias("paid_later")
    )
    denied = first.join(answers, "claim_id", "left").select("denial.file_id", "denial.claim_seq", "n_later", "paid_later")
    scored = scoring.score(claim_records(listing).join(denied, ["file_id", "claim_seq"]), carc, cpt, rules)
    answered = F.col("n_later").isNotNull()
    zero = F.lit(Decimal("0"))
    totals = scored.groupBy("Action_Classification", "Denial_Category").agg(
        F.count(F.lit(1)).alias("n_denied"), F.count_if(answered).alias("n_answered"),
        F.coalesce(F.sum(F.when(answered, F.col("Recovery_Raw"))), zero).alias("predicted"),
        F.coalesce(F.sum("paid_later"), zero).alias("paid"),
    )
    ratio = F.when(F.col("predicted") != 0, F.col("paid").cast("double") / F.col("predicted").cast("double"))
    return totals.select(
        "Action_Classification", "Denial_Category", "n_denied", "n_answered", money("predicted", 18).alias("predicted"),
        F.col("paid").cast("decimal(18,2)").alias("paid"), ratio.alias("paid_to_predicted"),
    )


def _sent(submissions: DataFrame) -> DataFrame:
    return submissions.where(F.col("submitted_at").isNotNull() & (F.col("claim_id") != ""))


def track_submitted_claims(submissions: DataFrame, posted: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every claim sent to a payer with the posting that answers its latest submission, and how long that took.

    Only postings produced on or after the day of the latest submission count.
    The first of them that is not a reversal is the answer. An unanswered claim waits until ``as_of``.
    """
    last = F.max_by(F.struct("practice", "payer_id", "submitted_at", "total_charge"), F.struct("submitted_at", "submission_id"))
    sent = _sent(submissions).groupBy("claim_id").agg(F.count(F.lit(1)).alias("n_submissions"), last.alias("last"))
    produced = F.to_date(parse_loose_date("txn_production_date")).alias("produced")
    later = posted.select("claim_id", "file_id", "claim_seq", "status", "paid", produced).join(sent, "claim_id").where(
        F.col("produced") >= F.to_date("last.submitted_at")
    )
    answer = F.when(~F.col("status").eqNullSafe(F.lit(REVERSAL)), F.struct("produced", "file_id", "claim_seq", "status"))
    answers = later.groupBy("claim_id").agg(F.sum("paid").alias("paid"), F.min(answer).alias("answer"))
    until = F.coalesce("answer.produced", F.to_date(F.lit(as_of)))
    return sent.join(answers, "claim_id", "left").select(
        "claim_id", "last.practice", "last.payer_id", "n_submissions", F.col("last.submitted_at").alias("last_submitted"),
        F.col("last.total_charge").alias("charge"), F.col("answer").isNotNull().alias("answered"), "answer.status",
        F.date_diff(until, F.to_date("last.submitted_at")).alias("wait_days"),
        F.coalesce("paid", F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("paid"),
    )


def roll_forward_receivables(submissions: DataFrame, posted: DataFrame) -> DataFrame:
    """What each payer owes from month to month: opening, billed, paid, written off and closing.

    A claim is billed once, to the payer and in the month of its first
    submission. Its postings fall in the month they were produced, or in
    that of their file's arrival if this cannot be read.
    """
    first = F.min_by(F.struct("payer_id", "submitted_at", "total_charge"), F.struct("submitted_at", "submission_id"))
    claims = _sent(submissions).groupBy("claim_id").agg(first.alias("first")).select("claim_id", "first.*")
    month = F.coalesce(parse_loose_date("txn_production_date"), "modified_at")
    moves = posted.select("claim_id", month.alias("at"), "paid", "patient", (F.col("excluded") - F.col("patient")).alias("contractual")).join(
        claims.select("claim_id", "payer_id"), "claim_id"
    )
    bills = claims.select("payer_id", F.col("submitted_at").alias("at"), F.col("total_charge").alias("billed"))
    parts = ["billed", "paid", "patient", "contractual"]
    months = bills.unionByName(moves.drop("claim_id"), allowMissingColumns=True).groupBy("payer_id", F.date_format("at", "yyyy-MM").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(Decimal("0"))).cast("decimal(18,2)").alias(c) for c in parts]
    )
    # One row per payer and month.
    change = F.col("billed") - F.col("paid") - F.col("patient") - F.col("contractual")
    closing = F.sum(change).over(Window.partitionBy("payer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select(
        "payer_id", "month", (closing - change).cast("decimal(18,2)").alias("opening"), *parts, closing.cast("decimal(18,2)").alias("closing")
    )


def payer_turnaround(claims: DataFrame) -> DataFrame:
    """Per payer and month: the days from a claim's service end to the remittance that answers it.

    ``claims`` are remittance claim rows; repeated deliveries count again. The
    exact median keeps one count per distinct number of days.
    """
    fields = claims.select("txn_payer_id", "txn_production_date", *claim_payment_columns(F.col("claim_text")))
    produced = F.to_date(parse_loose_date("txn_production_date"))
    served = F.to_date(parse_loose_date(F.coalesce(F.nullif("service_to", F.lit("")), "service_from")))
    timed = fields.select(
        F.col("txn_payer_id").alias("payer_id"), F.coalesce(F.date_format(produced, "yyyy-MM"), F.lit("unknown")).alias("month"),
        F.date_diff(produced, served).alias("days"), F.col("status").eqNullSafe(F.lit(DENIED)).alias("denied"),
    )
    return timed.groupBy("payer_id", "month").agg(
        F.count(F.lit(1)).alias("n_claims"), F.count("days").alias("n_timed"), F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"), F.max("days").alias("max_days"),
        F.avg(F.when(F.col("denied"), F.col("days"))).alias("mean_days_denied"),
        F.avg(F.when(~F.col("denied"), F.col("days"))).alias("mean_days_other"),
    )


# Reference SQL over the remittance tables, the accepted files (inventory) and the claim versions.
POSTINGS_SQL = BALANCED_ADJUSTMENTS_SQL + """,
first AS (SELECT arg_min(file_id, (modified_at, file_id)) AS file_id FROM remit_files WHERE lower(path) LIKE '%.edi' GROUP BY content),
outside AS (SELECT file_id, claim_seq, sum(coalesce(amount, 0)) AS excluded FROM chosen
            WHERE (group_code = 'PR' AND reason_code IN ('1', '2', '3')) OR (group_code = 'CO' AND reason_code = '45') GROUP BY ALL),
posting AS (SELECT c.* REPLACE (coalesce(c.claim_id, '') AS claim_id), coalesce(o.excluded, 0) AS excluded,
                   row_number() OVER (ORDER BY i.load_run, i.modified_at, i.path, c.claim_seq, c.file_id) AS place
            FROM claim_payments c JOIN first USING (file_id) JOIN inventory i USING (file_id) LEFT JOIN outside o USING (file_id, claim_seq)),
latest AS (SELECT * FROM posting WHERE status IS DISTINCT FROM '22' QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY place DESC) = 1)
"""

NET_RECOVERABLE_BALANCES_SQL = f"""
WITH {POSTINGS_SQL},
total AS (SELECT claim_id, count(*) AS n_postings, CAST(sum(coalesce(paid, 0)) AS DECIMAL(18,2)) AS paid FROM posting GROUP BY claim_id)
SELECT t.claim_id, t.n_postings, l.status, l.billed AS charge, t.paid, CAST(l.excluded AS DECIMAL(18,2)) AS excluded,
       CAST(l.billed - t.paid - l.excluded AS DECIMAL(18,2)) AS recoverable
FROM total t LEFT JOIN latest l USING (claim_id)"""

UNDERPAID_LINES_SQL = f"""
WITH {POSTINGS_SQL},
line AS (SELECT s.*, l.claim_id, r.payer_id, r.payee_npi,
                to_json([r.payer_id, r.payee_npi, s.qualifier, s.procedure_code, CAST(s.modifiers AS VARCHAR), CAST(s.units AS VARCHAR)]) AS alike
         FROM service_lines s JOIN latest l USING (file_id, claim_seq) LEFT JOIN remittances r USING (file_id, txn_seq)
         WHERE l.claim_id <> '' AND s.allowed > 0 AND s.billed IS NOT NULL AND s.procedure_code IS NOT NULL),
usual AS (SELECT alike, count(*) AS n_alike, quantile_disc(allowed, 0.5) AS usual_allowed FROM line GROUP BY alike)
SELECT file_id, claim_seq, line_seq, claim_id, payer_id, payee_npi, procedure_code, units, billed, allowed, n_alike, usual_allowed,
       least(usual_allowed, billed) - allowed AS shortfall
FROM line JOIN usual USING (alike) WHERE least(usual_allowed, billed) > allowed"""

BACKTEST_RECOVERY_ESTIMATES_SQL = f"""
WITH {POSTINGS_SQL},
denial AS (SELECT p.claim_id, p.place, v.* EXCLUDE (Claim_ID) FROM posting p JOIN versions v USING (file_id, claim_seq)
           WHERE p.status = '4' AND p.claim_id <> '' QUALIFY row_number() OVER (PARTITION BY p.claim_id ORDER BY p.place) = 1),
later AS (SELECT d.claim_id, count(*) AS n, sum(coalesce(p.paid, 0)) AS paid FROM denial d JOIN posting p USING (claim_id) WHERE p.place > d.place GROUP BY ALL),
scored AS (
  SELECT CASE WHEN k.denial_type = 'SOFT' THEN 'ACTIONABLE' WHEN k.denial_type = 'HARD' AND k.avg_recovery_rate > 25 THEN 'CONDITIONAL'
              WHEN k.denial_type = 'HARD' THEN 'WRITE-OFF CANDIDATE' ELSE 'REVIEW' END AS Action_Classification,
         k.denial_category AS Denial_Category, l.n, l.paid,
         coalesce(d.Balance_Amount, 0) * coalesce(nullif(r.payer_yield_rate, 0), 0.5) * coalesce(k.avg_recovery_rate, c.denial_rate_pct, 50) * 0.01 AS value
  FROM denial d LEFT JOIN later l USING (claim_id) LEFT JOIN carc_codes k ON k.carc_code = d.CARC_Code
  LEFT JOIN cpt_profiles c ON c.cpt_code = d.CPT_Code LEFT JOIN payer_rules r ON r.payer_id = d.Payer_ID)
SELECT Action_Classification, Denial_Category, count(*) AS n_denied, count(n) AS n_answered,
       round(coalesce(sum(value) FILTER (n IS NOT NULL), 0), 2) AS predicted, coalesce(sum(paid), 0) AS paid,
       sum(paid) / nullif(sum(value) FILTER (n IS NOT NULL), 0) AS paid_to_predicted
FROM scored GROUP BY ALL"""

DATED_POSTINGS_SQL = f"""
WITH {POSTINGS_SQL},
dated AS (
  SELECT p.*, i.modified_at, CASE WHEN regexp_full_match(trim(r.production_date), '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
       THEN try_strptime(trim(r.production_date), ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d']) END AS produced
  FROM posting p JOIN inventory i USING (file_id) LEFT JOIN remittances r USING (file_id, txn_seq)),
sent AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY submitted_at, submission_id) AS n,
                count(*) OVER (PARTITION BY claim_id) AS n_submissions
         FROM claim_submissions WHERE submitted_at IS NOT NULL AND claim_id <> '')"""

TRACK_SUBMITTED_CLAIMS_SQL = f"""{DATED_POSTINGS_SQL},
counting AS (SELECT s.claim_id, d.status, d.paid, d.file_id, d.claim_seq, CAST(d.produced AS DATE) AS day
             FROM sent s JOIN dated d USING (claim_id) WHERE s.n = s.n_submissions AND CAST(d.produced AS DATE) >= CAST(s.submitted_at AS DATE)),
money AS (SELECT claim_id, sum(coalesce(paid, 0)) AS paid FROM counting GROUP BY claim_id),
answer AS (SELECT * FROM counting WHERE status IS DISTINCT FROM '22'
           QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY day, file_id, claim_seq) = 1)
SELECT s.claim_id, practice, payer_id, n_submissions, submitted_at AS last_submitted, total_charge AS charge, a.claim_id IS NOT NULL AS answered,
       a.status, coalesce(a.day, DATE '2025-07-01') - CAST(submitted_at AS DATE) AS wait_days, coalesce(m.paid, 0) AS paid
FROM sent s LEFT JOIN money m USING (claim_id) LEFT JOIN answer a USING (claim_id) WHERE n = n_submissions"""

ROLL_FORWARD_RECEIVABLES_SQL = f"""{DATED_POSTINGS_SQL},
share AS (SELECT file_id, claim_seq, sum(coalesce(amount, 0)) FILTER (group_code = 'PR' AND reason_code IN ('1', '2', '3')) AS patient,
                 sum(coalesce(amount, 0)) FILTER (group_code = 'CO' AND reason_code = '45') AS contractual FROM chosen GROUP BY ALL),
move AS (SELECT payer_id, submitted_at AS moved_at, total_charge AS billed, 0 AS paid, 0 AS patient, 0 AS contractual FROM sent WHERE n = 1
         UNION ALL SELECT s.payer_id, coalesce(d.produced, d.modified_at), 0, coalesce(d.paid, 0), coalesce(h.patient, 0), coalesce(h.contractual, 0)
         FROM sent s JOIN dated d USING (claim_id) LEFT JOIN share h USING (file_id, claim_seq) WHERE s.n = 1),
total AS (SELECT payer_id, strftime(moved_at, '%Y-%m') AS month, sum(billed) AS billed, sum(paid) AS paid, sum(patient) AS patient, sum(contractual) AS contractual
          FROM move GROUP BY ALL),
closed AS (SELECT *, sum(billed - paid - patient - contractual) OVER (PARTITION BY payer_id ORDER BY month) AS closing FROM total)
SELECT payer_id, month, closing - (billed - paid - patient - contractual) AS opening, billed, paid, patient, contractual, closing FROM closed"""
