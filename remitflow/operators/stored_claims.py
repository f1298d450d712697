"""Checks and rollups over the stored claims table.

Every job here is a narrow projection or one grouped aggregate over the
claims, joined to small lookups with a size-checked broadcast. Aggregates use
partial (map-side) aggregation, so a payer or practice that holds a large
share of the claims is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow import AS_OF
from remitflow.functions.values import as_of_literal, code_list, money, parse_loose_date
from remitflow.operators.lookups import bounded_broadcast

DENIED = "4"

# Preventability of a denial by reason code: preventable causes, then codes
# that are denials nobody could have prevented.
PREVENTABLE_GROUPS = {
    "registration": ["31", "27", "22"],
    "coding": ["4", "11", "97", "167"],
    "authorization": ["197", "50"],
}
NOT_PREVENTABLE = ["96", "222", "109"]

KNOWN_STATUSES = ["1", "2", "3", "4", "22"]


def normalize_denial_dates(claims: DataFrame) -> DataFrame:
    ts = parse_loose_date(F.col("Denial_Date"))
    return claims.select(
        "Claim_ID",
        F.col("Denial_Date").alias("denial_date"),
        ts.alias("denial_ts"),
        ts.isNotNull().alias("date_ok"),
    )


def denial_trend_by_month(claims: DataFrame) -> DataFrame:
    ts = parse_loose_date(F.col("Denial_Date"))
    return (
        claims.where(F.col("Status") == DENIED)
        .withColumn("__ts", ts)
        .where(F.col("__ts").isNotNull())
        .groupBy("Payer_ID", F.date_format("__ts", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_denied"),
            money(F.sum("Balance_Amount")).alias("amount"),
        )
    )


def preventability(carc: Column) -> Column:
    """struct(preventability, denial_group) of a reason code compared exactly."""
    out = None
    for group, codes in PREVENTABLE_GROUPS.items():
        val = F.struct(F.lit("preventable").alias("p"), F.lit(group).alias("g"))
        out = F.when(carc.isin(*codes), val) if out is None else out.when(carc.isin(*codes), val)
    out = out.when(
        carc.isin(*NOT_PREVENTABLE),
        F.struct(F.lit("not_preventable").alias("p"), F.lit(None).cast("string").alias("g")),
    )
    return out.otherwise(F.struct(F.lit("unclassified").alias("p"), F.lit(None).cast("string").alias("g")))


def classify_preventability(claims: DataFrame) -> DataFrame:
    x = claims.select("Claim_ID", "CARC_Code", preventability(F.col("CARC_Code")).alias("__p"))
    return x.select(
        "Claim_ID", "CARC_Code",
        F.col("__p.p").alias("preventability"),
        F.col("__p.g").alias("denial_group"),
    )


def preventable_share_by_practice(claims: DataFrame) -> DataFrame:
    x = claims.where(F.col("Status") == DENIED).select(
        "Practice_Type", preventability(F.col("CARC_Code")).alias("__p")
    )
    g = F.col("__p.g")
    agg = x.groupBy("Practice_Type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_denied"),
        F.count_if(g == "registration").cast("bigint").alias("n_registration"),
        F.count_if(g == "coding").cast("bigint").alias("n_coding"),
        F.count_if(g == "authorization").cast("bigint").alias("n_authorization"),
        F.count_if(F.col("__p.p") == "not_preventable").cast("bigint").alias("n_not_preventable"),
        F.count_if(F.col("__p.p") == "unclassified").cast("bigint").alias("n_unclassified"),
    )
    return agg.withColumn(
        "preventable_share",
        (F.col("n_registration") + F.col("n_coding") + F.col("n_authorization")).cast("double")
        / F.col("n_denied").cast("double"),
    )


def normalize_reason_codes(claims: DataFrame, aliases: DataFrame) -> DataFrame:
    """Alias reason codes replaced by the standard codes they stand for."""
    a = bounded_broadcast(aliases.select(F.col("code").alias("__code"), F.col("maps_to").alias("__to")))
    carc = a.select(F.col("__code").alias("__c"), F.col("__to").alias("__carc_to"))
    rarc = a.select(F.col("__code").alias("__r"), F.col("__to").alias("__rarc_to"))
    x = claims.select("Claim_ID", "CARC_Code", "RARC_Code")
    x = x.join(carc, x["CARC_Code"] == carc["__c"], "left").join(rarc, x["RARC_Code"] == rarc["__r"], "left")
    return x.select(
        "Claim_ID",
        F.when(F.col("__c").isNotNull(), F.col("__carc_to")).otherwise(F.col("CARC_Code")).alias("CARC_Code"),
        F.when(F.col("__r").isNotNull(), F.col("__rarc_to")).otherwise(F.col("RARC_Code")).alias("RARC_Code"),
        F.col("__c").isNotNull().alias("carc_was_alias"),
        F.col("__r").isNotNull().alias("rarc_was_alias"),
    )


def payer_denial_patterns(claims: DataFrame) -> DataFrame:
    """Reasons each payer denies for, with shares of its denied claims and money.

    Claims are first reduced to one row per (payer, reason); the per-payer
    totals are then a window over that small result, not over the claims.
    """
    agg = (
        claims.where(F.col("Status") == DENIED)
        .groupBy("Payer_ID", "CARC_Code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_claims"), F.sum("Balance_Amount").alias("__amount"))
    )
    per_payer = Window.partitionBy("Payer_ID")
    total_n = F.sum("n_claims").over(per_payer)
    total_amount = F.sum("__amount").over(per_payer)
    return agg.select(
        "Payer_ID", "CARC_Code", "n_claims",
        money("__amount").alias("amount"),
        (F.col("n_claims") / total_n).cast("double").alias("claim_share"),
        F.when(total_amount != 0, F.col("__amount").cast("double") / total_amount.cast("double")).alias("amount_share"),
    )


def unmatched_codes(claims: DataFrame, carc: DataFrame, cpt: DataFrame, rules: DataFrame) -> DataFrame:
    def missing(kind: str, column: str, lookup: DataFrame, key: str) -> DataFrame:
        counts = (
            claims.where(F.col(column).isNotNull() & (F.col(column) != ""))
            .groupBy(F.col(column).alias("code"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_claims"))
        )
        known = bounded_broadcast(lookup.select(F.col(key).alias("code")).distinct())
        return counts.join(known, "code", "left_anti").select(F.lit(kind).alias("kind"), "code", "n_claims")

    return (
        missing("carc", "CARC_Code", carc, "carc_code")
        .unionByName(missing("cpt", "CPT_Code", cpt, "cpt_code"))
        .unionByName(missing("payer", "Payer_ID", rules, "payer_id"))
    )


def usual_reason_check(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    profiles = bounded_broadcast(
        cpt.select(F.col("cpt_code").alias("CPT_Code"), F.col("top_carc_codes").alias("Top_CARC_Codes"))
    )
    x = claims.where(F.col("Status") == DENIED).join(profiles, "CPT_Code", "inner")
    carc = F.col("CARC_Code")
    usual = F.coalesce(
        carc.isNotNull() & (carc != "") & F.array_contains(code_list("Top_CARC_Codes"), carc), F.lit(False)
    )
    return x.select("Claim_ID", "CPT_Code", "CARC_Code", "Top_CARC_Codes", usual.alias("is_usual_reason"))


def claim_store_quality(claims: DataFrame, aliases: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Eight data checks counted in one pass over the claims, one row per check."""
    alias_codes = bounded_broadcast(aliases.select(F.col("code").alias("__alias")).distinct())
    x = claims.join(alias_codes, F.col("CARC_Code") == F.col("__alias"), "left")
    raw = F.col("Denial_Date")
    ts = parse_loose_date(raw)
    blank = raw.isNull() | (raw == "")
    checks = {
        "empty_claim_id": F.col("Claim_ID") == "",
        "empty_payer": F.col("Payer_ID").isNull() | (F.col("Payer_ID") == ""),
        "unreadable_date": ~blank & ts.isNull(),
        "missing_date": blank,
        "future_date": ts > as_of_literal(as_of),
        "unknown_status": ~F.coalesce(F.col("Status").isin(*KNOWN_STATUSES), F.lit(False)),
        "nonpositive_balance": F.col("Balance_Amount").isNull() | (F.col("Balance_Amount") <= 0),
        "alias_reason": F.col("__alias").isNotNull(),
    }
    counts = x.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in checks)
    return counts.select(F.expr(f"stack({len(checks)}, {pairs}) as (check_name, n_rows)")).select(
        "check_name", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def distinct_payers(claims: DataFrame) -> DataFrame:
    return (
        claims.where(F.col("Payer_ID").isNotNull() & (F.col("Payer_ID") != ""))
        .groupBy("Payer_ID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_claims"))
        .orderBy(F.col("Payer_ID").cast("binary"))
    )


DEFAULT_RULE_DAYS = 120
DEFAULT_RULE_YIELD = Decimal("0.5000")


def seed_payer_rules(claims: DataFrame) -> DataFrame:
    """Default appeal rules for every non-empty payer on the claims."""
    return (
        claims.where(F.col("Payer_ID").isNotNull() & (F.col("Payer_ID") != ""))
        .select("Payer_ID")
        .distinct()
        .select(
            "Payer_ID",
            F.lit(DEFAULT_RULE_DAYS).cast("int").alias("Appeal_Deadline_Days"),
            F.lit(DEFAULT_RULE_YIELD).cast("decimal(5,4)").alias("Payer_Yield_Rate"),
        )
    )


QUANTILE_ACCURACY = 10_000


def approx_balance_quantiles_by_payer(claims: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of balances per payer.

    percentile_approx keeps a mergeable quantile summary per payer (partial
    aggregation), so a hot payer costs no more than a cold one per task; its
    rank error is at most n / accuracy, and every answer is an input value.
    """
    b = F.col("Balance_Amount").cast("double")
    return (
        claims.where(F.col("Balance_Amount").isNotNull())
        .groupBy("Payer_ID")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_claims"),
            F.percentile_approx(b, [0.5, 0.9, 0.99], accuracy).alias("__q"),
        )
        .select(
            "Payer_ID", "n_claims",
            F.get("__q", 0).alias("p50"), F.get("__q", 1).alias("p90"), F.get("__q", 2).alias("p99"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their names.

# Stored claims with the denial date parsed the way parse_loose_date does.
CLAIMS_WITH_DATES_SQL = r"""
claims AS (
  SELECT *, CASE
      WHEN regexp_full_match(d, '[0-9]{8}') THEN try_strptime(d, '%Y%m%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')
    END AS ts
  FROM (SELECT *, regexp_replace(denial_date, '^\s+|\s+$', '', 'g') AS d FROM claim_store)
)"""

NORMALIZE_DENIAL_DATES_SQL = f"""
WITH {CLAIMS_WITH_DATES_SQL}
SELECT claim_id AS Claim_ID, denial_date, ts AS denial_ts, ts IS NOT NULL AS date_ok FROM claims
"""

DENIAL_TREND_BY_MONTH_SQL = f"""
WITH {CLAIMS_WITH_DATES_SQL}
SELECT payer_id AS Payer_ID, strftime(ts, '%Y-%m') AS month, count(*) AS n_denied,
       CAST(sum(balance_amount) AS DECIMAL(14,2)) AS amount
FROM claims WHERE status = '4' AND ts IS NOT NULL
GROUP BY 1, 2
"""

PREVENTABILITY_CASE_SQL = """
CASE WHEN carc_code IN ('31','27','22','4','11','97','167','197','50') THEN 'preventable'
     WHEN carc_code IN ('96','222','109') THEN 'not_preventable' ELSE 'unclassified' END"""

DENIAL_GROUP_CASE_SQL = """
CASE WHEN carc_code IN ('31','27','22') THEN 'registration'
     WHEN carc_code IN ('4','11','97','167') THEN 'coding'
     WHEN carc_code IN ('197','50') THEN 'authorization' END"""

CLASSIFY_PREVENTABILITY_SQL = f"""
SELECT claim_id AS Claim_ID, carc_code AS CARC_Code, {PREVENTABILITY_CASE_SQL} AS preventability,
       {DENIAL_GROUP_CASE_SQL} AS denial_group
FROM claim_store
"""

PREVENTABLE_SHARE_BY_PRACTICE_SQL = f"""
WITH l AS (
  SELECT practice_type, {PREVENTABILITY_CASE_SQL} AS p, {DENIAL_GROUP_CASE_SQL} AS g
  FROM claim_store WHERE status = '4'
)
SELECT practice_type AS Practice_Type, count(*) AS n_denied,
       count(*) FILTER (WHERE g = 'registration') AS n_registration,
       count(*) FILTER (WHERE g = 'coding') AS n_coding,
       count(*) FILTER (WHERE g = 'authorization') AS n_authorization,
       count(*) FILTER (WHERE p = 'not_preventable') AS n_not_preventable,
       count(*) FILTER (WHERE p = 'unclassified') AS n_unclassified,
       (count(*) FILTER (WHERE g IS NOT NULL))::DOUBLE / count(*) AS preventable_share
FROM l GROUP BY 1
"""

NORMALIZE_REASON_CODES_SQL = """
SELECT c.claim_id AS Claim_ID,
       CASE WHEN a.code IS NOT NULL THEN a.maps_to ELSE c.carc_code END AS CARC_Code,
       CASE WHEN b.code IS NOT NULL THEN b.maps_to ELSE c.rarc_code END AS RARC_Code,
       a.code IS NOT NULL AS carc_was_alias, b.code IS NOT NULL AS rarc_was_alias
FROM claim_store c
LEFT JOIN reason_aliases a ON c.carc_code = a.code
LEFT JOIN reason_aliases b ON c.rarc_code = b.code
"""

PAYER_DENIAL_PATTERNS_SQL = """
WITH g AS (
  SELECT payer_id, carc_code, count(*) AS n, sum(balance_amount) AS amount
  FROM claim_store WHERE status = '4' GROUP BY 1, 2
)
SELECT payer_id AS Payer_ID, carc_code AS CARC_Code, n AS n_claims, CAST(amount AS DECIMAL(14,2)) AS amount,
       n::DOUBLE / sum(n) OVER (PARTITION BY payer_id) AS claim_share,
       CASE WHEN sum(amount) OVER (PARTITION BY payer_id) <> 0
            THEN amount::DOUBLE / (sum(amount) OVER (PARTITION BY payer_id))::DOUBLE END AS amount_share
FROM g
"""

UNMATCHED_CODES_SQL = """
SELECT 'carc' AS kind, carc_code AS code, count(*) AS n_claims FROM claim_store
WHERE carc_code <> '' AND carc_code NOT IN (SELECT carc_code FROM carc_codes) GROUP BY 2
UNION ALL
SELECT 'cpt', cpt_code, count(*) FROM claim_store
WHERE cpt_code <> '' AND cpt_code NOT IN (SELECT cpt_code FROM cpt_profiles) GROUP BY 2
UNION ALL
SELECT 'payer', payer_id, count(*) FROM claim_store
WHERE payer_id <> '' AND payer_id NOT IN (SELECT payer_id FROM payer_rules) GROUP BY 2
"""

USUAL_REASON_CHECK_SQL = """
SELECT c.claim_id AS Claim_ID, c.cpt_code AS CPT_Code, c.carc_code AS CARC_Code, p.top_carc_codes AS Top_CARC_Codes,
       coalesce(c.carc_code <> '' AND list_contains(list_transform(string_split(p.top_carc_codes, ','), lambda x: trim(x)),
                                                    c.carc_code), false) AS is_usual_reason
FROM claim_store c JOIN cpt_profiles p ON c.cpt_code = p.cpt_code
WHERE c.status = '4'
"""

CLAIM_STORE_QUALITY_SQL = f"""
WITH {CLAIMS_WITH_DATES_SQL},
flags AS (
  SELECT claim_id = '' AS empty_claim_id,
         payer_id IS NULL OR payer_id = '' AS empty_payer,
         denial_date IS NOT NULL AND denial_date <> '' AND ts IS NULL AS unreadable_date,
         denial_date IS NULL OR denial_date = '' AS missing_date,
         ts > TIMESTAMP '2025-07-01 12:00:00' AS future_date,
         status IS NULL OR status NOT IN ('1','2','3','4','22') AS unknown_status,
         balance_amount IS NULL OR balance_amount <= 0 AS nonpositive_balance,
         carc_code IN (SELECT code FROM reason_aliases) AS alias_reason
  FROM claims
)
UNPIVOT (
  SELECT count(*) FILTER (WHERE empty_claim_id) AS empty_claim_id,
         count(*) FILTER (WHERE empty_payer) AS empty_payer,
         count(*) FILTER (WHERE unreadable_date) AS unreadable_date,
         count(*) FILTER (WHERE missing_date) AS missing_date,
         count(*) FILTER (WHERE future_date) AS future_date,
         count(*) FILTER (WHERE unknown_status) AS unknown_status,
         count(*) FILTER (WHERE nonpositive_balance) AS nonpositive_balance,
         count(*) FILTER (WHERE alias_reason) AS alias_reason
  FROM flags
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""

DISTINCT_PAYERS_SQL = """
SELECT payer_id AS Payer_ID, count(*) AS n_claims FROM claim_store
WHERE payer_id IS NOT NULL AND payer_id <> '' GROUP BY 1 ORDER BY 1
"""

SEED_PAYER_RULES_SQL = """
SELECT DISTINCT payer_id AS Payer_ID, 120 AS Appeal_Deadline_Days, CAST(0.5 AS DECIMAL(5,4)) AS Payer_Yield_Rate
FROM claim_store WHERE payer_id IS NOT NULL AND payer_id <> ''
"""
