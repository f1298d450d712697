"""Scoring stored claims: payer terms, expected recovery, age and action class.

The claim is enriched with three exact left joins (reason master without its
own group code, procedure profile, payer rule) and every measure is a column
expression on that row, so scoring is a single narrow stage after broadcast
joins. Money stays in exact decimals; rounding happens once, at output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow import AS_OF
from remitflow.functions.values import (
    HUNDREDTH, as_of_literal, iso_text, money, parse_loose_date, whole_days_between,
)
from remitflow.operators.lookups import bounded_broadcast
from remitflow.operators.ranking import rank_rows, row_numbers_with_key, top_k_with_ties

DEFAULT_APPEAL_DAYS = 120
DEFAULT_YIELD = Decimal("0.5")
DEFAULT_RATE = Decimal("50")
DEFAULT_REWORK = Decimal("30")

DETAIL_COLUMNS = [
    "Claim_ID", "Payer_ID", "CPT_Code", "Group_Code", "CARC_Code", "RARC_Code",
    "Balance_Amount", "Status", "Denial_Date", "Denial_Date_ISO", "Practice_Type",
    "Denial_Type", "Denial_Category", "Avg_Recovery_Rate", "Rework_Cost_USD",
    "Priority_Tier", "Denial_Risk_Level", "Denial_Rate_Pct", "Recovery_Potential",
    "Top_CARC_Codes", "Top_RARC_Codes", "CARC_Description", "Expected_By_Payer",
    "Recovery_Value", "Net_Recovery_Value", "Days_Since_Denial", "Payer_Appeal_Days",
    "Time_Sensitivity", "Action_Classification", "Financial_Priority", "Rank_In_Payer",
    "Payer_Count", "Payer_Percentile",
]


def action_class(denial_type: Column, carc_rate: Column) -> Column:
    """SOFT -> ACTIONABLE; HARD above 25% -> CONDITIONAL; other HARD -> WRITE-OFF."""
    return (
        F.when(denial_type == "SOFT", F.lit("ACTIONABLE"))
        .when((denial_type == "HARD") & (carc_rate > F.lit(25)), F.lit("CONDITIONAL"))
        .when(denial_type == "HARD", F.lit("WRITE-OFF CANDIDATE"))
        .otherwise(F.lit("REVIEW"))
    )


def enrich(claims: DataFrame, carc: DataFrame, cpt: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Exact left joins on reason code, procedure code and payer."""
    out = claims.join(bounded_broadcast(carc.drop("Group_Code")), "CARC_Code", "left").join(
        bounded_broadcast(cpt), "CPT_Code", "left"
    )
    if rules is not None:
        out = out.join(bounded_broadcast(rules), "Payer_ID", "left")
    return out


def score(claims: DataFrame, carc: DataFrame, cpt: DataFrame, rules: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Claims with every scoring column except the ranks (unrounded money)."""
    e = enrich(claims, carc, cpt, rules)
    now = as_of_literal(as_of)
    days = F.coalesce(F.nullif(F.col("Appeal_Deadline_Days"), F.lit(0)), F.lit(DEFAULT_APPEAL_DAYS))
    yld = F.coalesce(F.nullif(F.col("Payer_Yield_Rate"), F.lit(Decimal("0"))), F.lit(DEFAULT_YIELD))
    expected = F.coalesce(F.col("Balance_Amount"), F.lit(Decimal("0.00"))) * yld
    rate = F.coalesce(F.col("Avg_Recovery_Rate"), F.col("Denial_Rate_Pct"), F.lit(DEFAULT_RATE))
    ts = parse_loose_date(F.col("Denial_Date"))
    return (
        e.withColumn("Payer_Appeal_Days", days.cast("int"))
        .withColumn("Expected_Raw", expected)
        .withColumn("Rate_Used", rate.cast("decimal(5,2)"))
        .withColumn("Recovery_Raw", F.col("Expected_Raw") * F.col("Rate_Used") * F.lit(HUNDREDTH))
        .withColumn(
            "Net_Raw",
            F.col("Recovery_Raw") - F.coalesce(F.col("Rework_Cost_USD"), F.lit(DEFAULT_REWORK)),
        )
        .withColumn("Denial_TS", ts)
        .withColumn("Denial_Date_ISO", iso_text(ts))
        .withColumn("Days_Since_Denial", whole_days_between(ts, now))
        .withColumn(
            "Time_Sensitivity",
            F.when(
                F.col("Days_Since_Denial").isNotNull()
                & ((F.col("Payer_Appeal_Days") - F.col("Days_Since_Denial")) <= 10),
                F.lit("CRITICAL"),
            ).otherwise(F.lit("STANDARD")),
        )
        .withColumn("Action_Classification", action_class(F.col("Denial_Type"), F.col("Avg_Recovery_Rate")))
    )


def denial_detail(scored: DataFrame) -> DataFrame:
    """Every claim scored and ranked globally and within its payer."""
    # Claim_ID is unique, so (Expected desc, Claim_ID) is a total order and
    # both row numbers come from one range pass. Only what it needs is moved
    # for that; the whole claims are moved once, to get their numbers.
    numbers = row_numbers_with_key(
        scored.select("Claim_ID", "Payer_ID", "Expected_Raw"),
        order=[("Expected_Raw", True), ("Claim_ID", False)],
        key="Payer_ID",
        row_number="Financial_Priority",
        key_row_number="Rank_In_Payer",
        key_count="Payer_Count",
    ).drop("Payer_ID", "Expected_Raw")
    return scored.join(numbers, "Claim_ID").withColumn(
        "Payer_Percentile",
        F.when(
            F.col("Payer_Count") > 1,
            (F.col("Rank_In_Payer") - 1).cast("double") / (F.col("Payer_Count") - 1).cast("double"),
        ).otherwise(F.lit(0.0)),
    ).select(*[_detail_col(c) for c in DETAIL_COLUMNS])


def _detail_col(name: str) -> Column:
    if name == "Expected_By_Payer":
        return money("Expected_Raw").alias(name)
    if name == "Recovery_Value":
        return money("Recovery_Raw").alias(name)
    if name == "Net_Recovery_Value":
        return money("Net_Raw").alias(name)
    return F.col(name)


def mean_to_cents(rate: Column) -> Column:
    """Mean of a 2-decimal column rounded half up to cents, in exact integer steps.

    avg() on decimals rounds its own result first; summing whole cents and
    rounding the quotient once keeps the mean exact.
    """
    cents = F.sum((rate * F.lit(100)).cast("long"))
    n = F.count(rate)
    half_up = F.signum(cents).cast("long") * ((F.abs(cents) * F.lit(2) + n).cast("long") / (n * F.lit(2))).cast("long")
    return F.when(n > 0, (half_up.cast("decimal(20,0)") * F.lit(HUNDREDTH)).cast("decimal(5,2)"))


def recovery_measures() -> list[Column]:
    """The rollup measures shared by every grouping of scored claims."""
    return [
        F.count(F.lit(1)).alias("Count"),
        money(F.sum("Balance_Amount")).alias("Total_Balance"),
        F.sum("Recovery_Raw").alias("__expected_raw"),
        money(F.sum("Net_Raw")).alias("Net_Recovery"),
        mean_to_cents(F.col("Rate_Used")).alias("Avg_Denial_Rate"),
        F.count_if(F.col("Denial_Risk_Level") == "HIGH").alias("High_Risk_Count"),
    ]


def unknown_if_blank(c: str) -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("<unknown>")).alias(c)


def procedure_rollup(scored: DataFrame, keep_order_key: bool = False) -> DataFrame:
    """Recoverable money per procedure code, largest expected recovery first.

    ``keep_order_key`` keeps the unrounded expected recovery (``__expected_raw``)
    that orders the rows, for writers that sort on their own.
    """
    agg = scored.groupBy(unknown_if_blank("CPT_Code")).agg(*recovery_measures())
    out = agg.orderBy(F.col("__expected_raw").desc(), F.col("CPT_Code").asc()).select(
        "CPT_Code",
        F.col("Count").cast("bigint").alias("Count"),
        "Total_Balance",
        money("__expected_raw").alias("Expected_Recovery"),
        "Net_Recovery",
        "Avg_Denial_Rate",
        F.col("High_Risk_Count").cast("bigint").alias("High_Risk_Count"),
        *(["__expected_raw"] if keep_order_key else []),
    )
    return out


def practice_payer_reason_rollup(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy(
        unknown_if_blank("Practice_Type"), unknown_if_blank("Payer_ID"), unknown_if_blank("CARC_Code")
    ).agg(*recovery_measures())
    return agg.select(
        "Practice_Type", "Payer_ID", "CARC_Code",
        F.col("Count").cast("bigint").alias("Count"),
        "Total_Balance",
        money("__expected_raw").alias("Expected_Recovery"),
        "Net_Recovery", "Avg_Denial_Rate",
        F.col("High_Risk_Count").cast("bigint").alias("High_Risk_Count"),
    )


AGE_BANDS = [(None, 0, "<0"), (0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180")]


def age_band(days: Column) -> Column:
    return (
        F.when(days.isNull(), F.lit("no date"))
        .when(days < 0, F.lit("<0"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .when(days <= 180, F.lit("91-180"))
        .otherwise(F.lit("181+"))
    )


def denial_aging_by_payer(scored: DataFrame) -> DataFrame:
    return (
        scored.where(F.col("Status") == "4")
        .groupBy("Payer_ID", age_band(F.col("Days_Since_Denial")).alias("band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_claims"),
            money(F.sum("Balance_Amount")).alias("balance"),
            money(F.sum("Expected_Raw")).alias("expected"),
        )
    )


def expected_by_payer(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Claims with the unrounded expected payer value (defaults for missing terms)."""
    yld = F.coalesce(F.nullif(F.col("Payer_Yield_Rate"), F.lit(Decimal("0"))), F.lit(DEFAULT_YIELD))
    return claims.join(bounded_broadcast(rules), "Payer_ID", "left").withColumn(
        "Expected_Raw", F.coalesce(F.col("Balance_Amount"), F.lit(Decimal("0.00"))) * yld
    )


def global_priority(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Exact global row number, rank and dense rank by expected payer value."""
    e = expected_by_payer(claims, rules).select("Claim_ID", "Expected_Raw")
    ranked = rank_rows(
        e,
        order=[("Expected_Raw", True)],
        tiebreak=[("Claim_ID", False)],
        row_number="row_no",
        rank="rank_no",
        dense_rank="dense_no",
    )
    return ranked.select(
        "Claim_ID", money("Expected_Raw").alias("Expected_By_Payer"), "row_no", "rank_no", "dense_no"
    )


def top_with_ties(claims: DataFrame, rules: DataFrame, k: int = 100) -> DataFrame:
    """The k highest expected payer values, keeping every claim tied at the cut.

    A rank threshold, not a row limit: ties at the k-th value are all kept,
    and many claims tied at the top never gather in one task.
    """
    e = expected_by_payer(claims, rules).select("Claim_ID", "Expected_Raw")
    return top_k_with_ties(e, "Expected_Raw", k, rank="rank_no").select(
        "Claim_ID", money("Expected_Raw").alias("Expected_By_Payer"), "rank_no"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

SCORED_CLAIMS_SQL = r"""
claims AS (
  SELECT *, CASE
      WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')
    END AS ts
  FROM (SELECT *, regexp_replace(denial_date, '^\s+|\s+$', '', 'g') AS d FROM claim_store)
),
scored AS (
  SELECT c.*, k.carc_description, k.denial_type, k.denial_category, k.avg_recovery_rate, k.rework_cost_usd,
         k.priority_tier, p.denial_risk_level, p.denial_rate_pct, p.recovery_potential, p.top_carc_codes,
         p.top_rarc_codes,
         coalesce(nullif(r.appeal_deadline_days, 0), 120) AS appeal_days,
         coalesce(c.balance_amount, 0) * coalesce(nullif(r.payer_yield_rate, 0), CAST(0.5 AS DECIMAL(5,4))) AS expected,
         CAST(coalesce(k.avg_recovery_rate, p.denial_rate_pct, 50) AS DECIMAL(5,2)) AS rate,
         CAST(floor(date_diff('second', ts, TIMESTAMP '2025-07-01 12:00:00') / 86400) AS INTEGER) AS days
  FROM claims c
  LEFT JOIN carc_codes k ON c.carc_code = k.carc_code
  LEFT JOIN cpt_profiles p ON c.cpt_code = p.cpt_code
  LEFT JOIN payer_rules r ON c.payer_id = r.payer_id
),
valued AS (
  SELECT *, expected * rate * 0.01 AS recovery,
         expected * rate * 0.01 - coalesce(rework_cost_usd, 30) AS net
  FROM scored
)"""

DENIAL_DETAIL_SQL = f"""
WITH {SCORED_CLAIMS_SQL}
SELECT claim_id AS Claim_ID, payer_id AS Payer_ID, cpt_code AS CPT_Code, group_code AS Group_Code,
       carc_code AS CARC_Code, rarc_code AS RARC_Code, balance_amount AS Balance_Amount, status AS Status,
       denial_date AS Denial_Date, coalesce(strftime(ts, '%Y-%m-%dT%H:%M:%S'), '') AS Denial_Date_ISO,
       practice_type AS Practice_Type, denial_type AS Denial_Type, denial_category AS Denial_Category,
       avg_recovery_rate AS Avg_Recovery_Rate, rework_cost_usd AS Rework_Cost_USD, priority_tier AS Priority_Tier,
       denial_risk_level AS Denial_Risk_Level, denial_rate_pct AS Denial_Rate_Pct,
       recovery_potential AS Recovery_Potential, top_carc_codes AS Top_CARC_Codes, top_rarc_codes AS Top_RARC_Codes,
       carc_description AS CARC_Description,
       CAST(round(expected, 2) AS DECIMAL(14,2)) AS Expected_By_Payer,
       CAST(round(recovery, 2) AS DECIMAL(14,2)) AS Recovery_Value,
       CAST(round(net, 2) AS DECIMAL(14,2)) AS Net_Recovery_Value,
       days AS Days_Since_Denial, appeal_days AS Payer_Appeal_Days,
       CASE WHEN days IS NOT NULL AND appeal_days - days <= 10 THEN 'CRITICAL' ELSE 'STANDARD' END AS Time_Sensitivity,
       CASE WHEN denial_type = 'SOFT' THEN 'ACTIONABLE'
            WHEN denial_type = 'HARD' AND avg_recovery_rate > 25 THEN 'CONDITIONAL'
            WHEN denial_type = 'HARD' THEN 'WRITE-OFF CANDIDATE' ELSE 'REVIEW' END AS Action_Classification,
       row_number() OVER (ORDER BY expected DESC, claim_id) AS Financial_Priority,
       row_number() OVER (PARTITION BY payer_id ORDER BY expected DESC, claim_id) AS Rank_In_Payer,
       count(*) OVER (PARTITION BY payer_id) AS Payer_Count,
       CASE WHEN count(*) OVER (PARTITION BY payer_id) > 1
            THEN (row_number() OVER (PARTITION BY payer_id ORDER BY expected DESC, claim_id) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY payer_id) - 1) ELSE 0.0 END AS Payer_Percentile
FROM valued
"""

ROLLUP_MEASURES_SQL = """
count(*) AS Count,
CAST(round(sum(balance_amount), 2) AS DECIMAL(14,2)) AS Total_Balance,
CAST(round(sum(recovery), 2) AS DECIMAL(14,2)) AS Expected_Recovery,
CAST(round(sum(net), 2) AS DECIMAL(14,2)) AS Net_Recovery,
CAST(CAST((2 * sum(CAST(rate * 100 AS BIGINT)) + count(rate)) // (2 * count(rate)) AS DECIMAL(18,0)) * 0.01
     AS DECIMAL(5,2)) AS Avg_Denial_Rate,
count(*) FILTER (WHERE denial_risk_level = 'HIGH') AS High_Risk_Count"""

PROCEDURE_ROLLUP_SQL = f"""
WITH {SCORED_CLAIMS_SQL}
SELECT coalesce(nullif(cpt_code, ''), '<unknown>') AS CPT_Code, {ROLLUP_MEASURES_SQL}
FROM valued GROUP BY 1 ORDER BY sum(recovery) DESC, 1
"""

PRACTICE_PAYER_REASON_ROLLUP_SQL = f"""
WITH {SCORED_CLAIMS_SQL}
SELECT coalesce(nullif(practice_type, ''), '<unknown>') AS Practice_Type,
       coalesce(nullif(payer_id, ''), '<unknown>') AS Payer_ID,
       coalesce(nullif(carc_code, ''), '<unknown>') AS CARC_Code, {ROLLUP_MEASURES_SQL}
FROM valued GROUP BY 1, 2, 3
"""

DENIAL_AGING_BY_PAYER_SQL = f"""
WITH {SCORED_CLAIMS_SQL}
SELECT payer_id AS Payer_ID,
       CASE WHEN days IS NULL THEN 'no date' WHEN days < 0 THEN '<0' WHEN days <= 30 THEN '0-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' WHEN days <= 180 THEN '91-180'
            ELSE '181+' END AS band,
       count(*) AS n_claims, CAST(round(sum(balance_amount), 2) AS DECIMAL(14,2)) AS balance,
       CAST(round(sum(expected), 2) AS DECIMAL(14,2)) AS expected
FROM valued WHERE status = '4' GROUP BY 1, 2
"""

GLOBAL_PRIORITY_SQL = f"""
WITH {SCORED_CLAIMS_SQL}
SELECT claim_id AS Claim_ID, CAST(round(expected, 2) AS DECIMAL(14,2)) AS Expected_By_Payer,
       row_number() OVER (ORDER BY expected DESC, claim_id) AS row_no,
       rank() OVER (ORDER BY expected DESC) AS rank_no,
       dense_rank() OVER (ORDER BY expected DESC) AS dense_no
FROM valued
"""

TOP_DENIALS_WITH_TIES_SQL = f"""
SELECT Claim_ID, Expected_By_Payer, rank_no FROM ({GLOBAL_PRIORITY_SQL}) WHERE rank_no <= 100
"""
