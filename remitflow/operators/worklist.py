"""Appeal work queue: denied claims inside their payer's appeal window.

Only denied claims with a payer rule are considered (an inner join on the
payer), filtered to those whose denial date is within the appeal window on the
report date. Each is valued, classified, ranked globally by expected payer
value (ties share a rank) and routed by the reason master's department.
The ranking uses the balanced exact ranking, since ``rank <= 100 OR
critical`` cannot be answered by a per-partition top-k.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow import AS_OF
from remitflow.functions.values import HUNDREDTH, as_of_literal, iso_text, parse_loose_date, whole_days_between
from remitflow.operators.lookups import bounded_broadcast
from remitflow.operators.ranking import rank_rows
from remitflow.operators.scoring import action_class

DENIED_STATUSES = ("Denied", "4")

QUEUE_COLUMNS = [
    "Claim_ID", "Payer_ID", "CPT_Code", "CARC_Code", "RARC_Code", "Group_Code",
    "Balance_Amount", "Expected_Recovery_Value", "Net_Recovery_Value", "Denial_Category",
    "Denial_Type", "Action_Classification", "Route_To_Department", "Recovery_Action",
    "CPT_Denial_Risk", "CPT_Root_Cause", "CPT_Prevention", "Financial_Priority",
    "Time_Sensitivity", "Priority_Tier", "Avg_Recovery_Rate", "Rework_Cost_USD",
]

# Fallback categories for reasons the master does not know, in test order.
FALLBACK_CATEGORIES = [
    (("16", "B15"), "Billing Error"),
    (("22", "109"), "Provider Enrollment"),
    (("1", "2", "3"), "Patient Responsibility"),
    (("50", "96"), "Non-Covered"),
    (("4", "11"), "Coding"),
]


def denial_category(category: Column, carc: Column) -> Column:
    fallback = None
    for codes, label in FALLBACK_CATEGORIES:
        cond = carc.isin(*codes)
        fallback = F.when(cond, F.lit(label)) if fallback is None else fallback.when(cond, F.lit(label))
    return F.coalesce(category, fallback.otherwise(F.lit("Credentialing")))


def appealable(claims: DataFrame, rules: DataFrame, as_of: str = AS_OF, statuses=DENIED_STATUSES) -> DataFrame:
    """Denied claims with a payer rule whose appeal window is open on as_of."""
    now = as_of_literal(as_of)
    ts = parse_loose_date(F.col("Denial_Date"))
    return (
        claims.where(F.col("Status").isin(*statuses))
        .join(bounded_broadcast(rules), "Payer_ID", "inner")
        .withColumn("Denial_TS", ts)
        .where(
            F.col("Denial_TS").isNotNull()
            & F.col("Appeal_Deadline_Days").isNotNull()
            & (F.col("Denial_TS") >= now - F.make_dt_interval(F.col("Appeal_Deadline_Days")))
        )
    )


def appealable_denials(claims: DataFrame, rules: DataFrame, as_of: str = AS_OF) -> DataFrame:
    a = appealable(claims, rules, as_of)
    return a.select(
        "Claim_ID", "Payer_ID", "Balance_Amount",
        iso_text("Denial_TS").alias("Denial_Date_ISO"),
        "Appeal_Deadline_Days",
        (F.col("Appeal_Deadline_Days") - whole_days_between("Denial_TS", as_of_literal(as_of))).alias("days_left"),
    )


def expired_appeals(claims: DataFrame, rules: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Denied claims whose payer's appeal window closed before as_of."""
    now = as_of_literal(as_of)
    ts = parse_loose_date(F.col("Denial_Date"))
    e = (
        claims.where(F.col("Status").isin(*DENIED_STATUSES))
        .join(bounded_broadcast(rules.where(F.col("Appeal_Deadline_Days").isNotNull())), "Payer_ID", "inner")
        .withColumn("Denial_TS", ts)
        .where(
            F.col("Denial_TS").isNotNull()
            & (F.col("Denial_TS") < now - F.make_dt_interval(F.col("Appeal_Deadline_Days")))
        )
    )
    return e.select(
        "Claim_ID", "Payer_ID", "Balance_Amount", "Appeal_Deadline_Days",
        (whole_days_between("Denial_TS", now) - F.col("Appeal_Deadline_Days")).alias("days_over"),
        (F.col("Balance_Amount") * F.col("Payer_Yield_Rate")).cast("decimal(20,6)").alias("lost_value"),
    )


def expected_recovery() -> Column:
    return (F.col("Balance_Amount") * F.col("Payer_Yield_Rate")).cast("decimal(20,6)")


def net_recovery() -> Column:
    """What an appeal is expected to bring, after the cost of working it."""
    net = (
        expected_recovery() * F.coalesce(F.col("Avg_Recovery_Rate"), F.lit(Decimal("50"))) * F.lit(HUNDREDTH)
        - F.coalesce(F.col("Rework_Cost_USD"), F.lit(Decimal("30")))
    )
    return F.round(net, 2).cast("decimal(12,2)")


def _best_plan(appeals: pd.DataFrame, per_day: int) -> pd.DataFrame:
    """One department's appeals with the day (from 0) each is worked on; those that do not fit are left out.

    Appeals are taken by deadline. Whenever more are taken than can be worked
    by then, the least valuable one is dropped, which keeps the sum as large as it can be.
    """
    appeals = appeals.sort_values(["days", "Claim_ID"], ignore_index=True)
    taken: list[tuple[Decimal, int]] = []
    for i, (value, days) in enumerate(zip(appeals["value"], appeals["days"], strict=True)):
        heapq.heappush(taken, (value, i))
        if len(taken) > days * per_day:
            heapq.heappop(taken)
    worked = appeals.loc[sorted(i for _, i in taken)].reset_index(drop=True)
    worked["day"] = worked.index // per_day
    return worked[["Claim_ID", "department", "value", "last_day", "day"]]


def schedule_appeals(
    claims: DataFrame, carc: DataFrame, rules: DataFrame, as_of: str = AS_OF, per_day: int = 1
) -> DataFrame:
    """Which open appeals each department works on which day, so that the most money is won back in time.

    A department can work ``per_day`` appeals a day from ``as_of`` on. Of the
    appeals with one deadline, no more can be worked than there are places until
    then, so only the most valuable ones reach the task that plans for a
    department: their number depends on the deadlines, not on the claims.
    """
    start = F.to_date(F.lit(as_of))
    last_day = F.date_add(F.to_date("Denial_TS"), F.col("Appeal_Deadline_Days"))
    appeals = appealable(claims, rules, as_of).join(bounded_broadcast(carc.drop("Group_Code")), "CARC_Code").select(
        "Claim_ID", F.col("Route_To_Department").alias("department"), net_recovery().alias("value"), last_day.alias("last_day"),
        (F.date_diff(last_day, start) + 1).alias("days"),
    ).where("value > 0 AND days > 0")
    longest = appeals.agg(F.max("days")).first()[0] or 0
    best = Window.partitionBy("department", "last_day").orderBy(F.desc("value"), "Claim_ID")
    # The first limit is a constant, so that it also works before the shuffle.
    fitting = appeals.withColumn("place", F.row_number().over(best)).where(F.col("place") <= longest * per_day)
    planned = fitting.where(F.col("place") <= F.col("days") * per_day).drop("place").groupBy("department").applyInPandas(
        lambda frame: _best_plan(frame, per_day), "Claim_ID string, department string, value decimal(12,2), last_day date, day int"
    )
    return planned.select("Claim_ID", "department", "value", "last_day", F.date_add(start, F.col("day")).alias("work_day"))


def work_queue(
    claims: DataFrame,
    carc: DataFrame,
    cpt: DataFrame,
    rules: DataFrame,
    as_of: str = AS_OF,
    top_n: int = 100,
    statuses=DENIED_STATUSES,
) -> DataFrame:
    facts = (
        appealable(claims, rules, as_of, statuses)
        .join(bounded_broadcast(carc.drop("Group_Code")), "CARC_Code", "left")
        .join(bounded_broadcast(cpt), "CPT_Code", "left")
    )
    facts = (
        facts.withColumn("Expected_Recovery_Value", expected_recovery())
        .withColumn("Net_Recovery_Value", net_recovery())
        .withColumn("Denial_Category", denial_category(F.col("Denial_Category"), F.col("CARC_Code")))
        .withColumn(
            "Time_Sensitivity",
            F.when(F.col("Appeal_Deadline_Days") < 10, F.lit("CRITICAL")).otherwise(F.lit("STANDARD")),
        )
        .withColumn("Action_Classification", action_class(F.col("Denial_Type"), F.col("Avg_Recovery_Rate")))
        .withColumn("CPT_Denial_Risk", F.col("Denial_Risk_Level"))
        .withColumn("CPT_Root_Cause", F.col("Common_Root_Cause"))
        .withColumn("CPT_Prevention", F.col("Prevention_Strategy"))
    )
    # Only the ranked value is moved for the ranking; the whole claims join their ranks once.
    ranks = rank_rows(
        facts.select("Claim_ID", "Expected_Recovery_Value"), order=[("Expected_Recovery_Value", True)], tiebreak=[("Claim_ID", False)], row_number=None, rank="Financial_Priority"
    ).drop("Expected_Recovery_Value")
    return (
        facts.join(ranks, "Claim_ID").where((F.col("Financial_Priority") <= F.lit(top_n)) | (F.col("Time_Sensitivity") == "CRITICAL"))
        .where(F.col("Action_Classification").isin("ACTIONABLE", "CONDITIONAL", "REVIEW"))
        .orderBy(
            F.col("Time_Sensitivity").desc(),
            F.col("Action_Classification").asc(),
            F.col("Net_Recovery_Value").desc(),
            F.col("Claim_ID").asc(),
        )
        .select(*QUEUE_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

DENIED_WITH_RULES_SQL = r"""
claims AS (
  SELECT *, CASE
      WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')
    END AS ts
  FROM (SELECT *, regexp_replace(denial_date, '^\s+|\s+$', '', 'g') AS d FROM claim_store
        WHERE status IN ('Denied', '4'))
),
ruled AS (
  SELECT c.*, r.appeal_deadline_days, r.payer_yield_rate,
         CAST(floor(date_diff('second', c.ts, TIMESTAMP '2025-07-01 12:00:00') / 86400) AS INTEGER) AS days
  FROM claims c JOIN payer_rules r ON c.payer_id = r.payer_id
  WHERE c.ts IS NOT NULL AND r.appeal_deadline_days IS NOT NULL
)"""

APPEALABLE_DENIALS_SQL = f"""
WITH {DENIED_WITH_RULES_SQL}
SELECT claim_id AS Claim_ID, payer_id AS Payer_ID, balance_amount AS Balance_Amount,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') AS Denial_Date_ISO, appeal_deadline_days AS Appeal_Deadline_Days,
       appeal_deadline_days - days AS days_left
FROM ruled WHERE ts >= TIMESTAMP '2025-07-01 12:00:00' - to_days(appeal_deadline_days)
"""

EXPIRED_APPEALS_SQL = f"""
WITH {DENIED_WITH_RULES_SQL}
SELECT claim_id AS Claim_ID, payer_id AS Payer_ID, balance_amount AS Balance_Amount,
       appeal_deadline_days AS Appeal_Deadline_Days, days - appeal_deadline_days AS days_over,
       CAST(balance_amount * payer_yield_rate AS DECIMAL(20,6)) AS lost_value
FROM ruled WHERE ts < TIMESTAMP '2025-07-01 12:00:00' - to_days(appeal_deadline_days)
"""

WORK_QUEUE_SQL = f"""
WITH {DENIED_WITH_RULES_SQL},
facts AS (
  SELECT c.claim_id AS Claim_ID, c.payer_id AS Payer_ID, c.cpt_code AS CPT_Code, c.carc_code AS CARC_Code,
         c.rarc_code AS RARC_Code, c.group_code AS Group_Code, c.balance_amount AS Balance_Amount,
         CAST(c.balance_amount * c.payer_yield_rate AS DECIMAL(20,6)) AS Expected_Recovery_Value,
         CAST(round(CAST(c.balance_amount * c.payer_yield_rate AS DECIMAL(20,6))
                    * coalesce(k.avg_recovery_rate, 50) * 0.01 - coalesce(k.rework_cost_usd, 30), 2) AS DECIMAL(12,2))
           AS Net_Recovery_Value,
         coalesce(k.denial_category, CASE
             WHEN c.carc_code IN ('16', 'B15') THEN 'Billing Error'
             WHEN c.carc_code IN ('22', '109') THEN 'Provider Enrollment'
             WHEN c.carc_code IN ('1', '2', '3') THEN 'Patient Responsibility'
             WHEN c.carc_code IN ('50', '96') THEN 'Non-Covered'
             WHEN c.carc_code IN ('4', '11') THEN 'Coding'
             ELSE 'Credentialing' END) AS Denial_Category,
         k.denial_type AS Denial_Type,
         CASE WHEN k.denial_type = 'SOFT' THEN 'ACTIONABLE'
              WHEN k.denial_type = 'HARD' AND k.avg_recovery_rate > 25 THEN 'CONDITIONAL'
              WHEN k.denial_type = 'HARD' THEN 'WRITE-OFF CANDIDATE'
              ELSE 'REVIEW' END AS Action_Classification,
         k.route_to_department AS Route_To_Department, k.recovery_action AS Recovery_Action,
         p.denial_risk_level AS CPT_Denial_Risk, p.common_root_cause AS CPT_Root_Cause,
         p.prevention_strategy AS CPT_Prevention,
         CASE WHEN c.appeal_deadline_days < 10 THEN 'CRITICAL' ELSE 'STANDARD' END AS Time_Sensitivity,
         k.priority_tier AS Priority_Tier, k.avg_recovery_rate AS Avg_Recovery_Rate,
         k.rework_cost_usd AS Rework_Cost_USD
  FROM ruled c
  LEFT JOIN carc_codes k ON k.carc_code = c.carc_code
  LEFT JOIN cpt_profiles p ON p.cpt_code = c.cpt_code
  WHERE c.ts >= TIMESTAMP '2025-07-01 12:00:00' - to_days(c.appeal_deadline_days)
),
ranked AS (SELECT *, rank() OVER (ORDER BY Expected_Recovery_Value DESC NULLS LAST) AS Financial_Priority FROM facts)
SELECT Claim_ID, Payer_ID, CPT_Code, CARC_Code, RARC_Code, Group_Code, Balance_Amount, Expected_Recovery_Value,
       Net_Recovery_Value, Denial_Category, Denial_Type, Action_Classification, Route_To_Department, Recovery_Action,
       CPT_Denial_Risk, CPT_Root_Cause, CPT_Prevention, Financial_Priority, Time_Sensitivity, Priority_Tier,
       Avg_Recovery_Rate, Rework_Cost_USD
FROM ranked
WHERE (Financial_Priority <= 100 OR Time_Sensitivity = 'CRITICAL')
  AND Action_Classification IN ('ACTIONABLE', 'CONDITIONAL', 'REVIEW')
ORDER BY Time_Sensitivity DESC, Action_Classification ASC, Net_Recovery_Value DESC NULLS LAST, Claim_ID ASC
"""


def appeal_deadline_calendar(claims: DataFrame, rules: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Open appeals per payer by the week their window closes.

    For the appealable denials (window still open on as_of), the deadline is
    the denial date plus the payer's appeal days; claims are counted per payer
    and the Monday of the deadline's week, with their balance and expected
    payer value (balance x yield, null yield left out of the sum), so a team
    can work the deadlines before they pass.
    """
    a = appealable(claims, rules, as_of)
    deadline = F.col("Denial_TS") + F.make_dt_interval(F.col("Appeal_Deadline_Days"))
    return (
        a.select(
            "Payer_ID",
            F.to_date(F.date_trunc("week", deadline)).alias("week_start"),
            "Balance_Amount",
            (F.col("Balance_Amount") * F.col("Payer_Yield_Rate")).alias("__expected"),
        )
        .groupBy("Payer_ID", "week_start")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_claims"),
            F.sum("Balance_Amount").cast("decimal(14,2)").alias("balance"),
            F.sum("__expected").cast("decimal(20,6)").alias("expected_value"),
        )
    )


APPEAL_DEADLINE_CALENDAR_SQL = f"""
WITH {DENIED_WITH_RULES_SQL}
SELECT payer_id AS Payer_ID,
       CAST(date_trunc('week', ts + to_days(appeal_deadline_days)) AS DATE) AS week_start,
       count(*) AS n_claims, CAST(sum(balance_amount) AS DECIMAL(14,2)) AS balance,
       CAST(sum(balance_amount * payer_yield_rate) AS DECIMAL(20,6)) AS expected_value
FROM ruled WHERE ts >= TIMESTAMP '2025-07-01 12:00:00' - to_days(appeal_deadline_days)
GROUP BY ALL
"""
