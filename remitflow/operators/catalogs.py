"""Catalog joins and lookup checks: practices, payer directory, fee schedule.

The catalogs are small fixed tables; each is broadcast only after its row
count is checked (see :mod:`remitflow.operators.lookups`), so enriching
service lines is a map-side join that never shuffles the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.values import money
from remitflow.operators.lookups import bounded_broadcast
from remitflow.operators.remit_tables import LINE_FIELDS, service_lines


def lines_with_context(claims: DataFrame, *wanted: str) -> DataFrame:
    """Service lines with their file's practice and their transaction's payer ID.

    ``wanted`` names the only values of a line to keep. They come behind a
    one-element explode, so that a filter on them does not parse the line again.
    """
    lines = service_lines(claims, "practice_type", "txn_payer_id").select(
        "file_id", "claim_seq", F.col("practice_type").alias("practice"),
        F.col("txn_payer_id").alias("payer_id"), *LINE_FIELDS,
    )
    if wanted:
        lines = lines.select("file_id", "claim_seq", "line_seq", "practice", "payer_id", F.inline(F.array(F.struct(*wanted))))
    return lines


def line_catalog_enrichment(
    lines: DataFrame, practices: DataFrame, directory: DataFrame, fees: DataFrame
) -> DataFrame:
    p = bounded_broadcast(practices.select("practice", "display_name", "taxonomy"))
    d = bounded_broadcast(directory.select("payer_id", "payer_key", "plan_type"))
    fee = bounded_broadcast(
        fees.select("practice", F.col("code").alias("procedure_code"), F.col("price").alias("list_price"))
        .dropDuplicates(["practice", "procedure_code"])
    )
    return (
        lines.join(p, "practice", "left")
        .join(d, "payer_id", "left")
        .join(fee, ["practice", "procedure_code"], "left")
    )


ENRICHMENT_COLUMNS = [
    "file_id", "claim_seq", "line_seq", "practice", "display_name", "taxonomy", "payer_id",
    "payer_key", "plan_type", "procedure_code", "list_price",
]


def charge_basis(billed: Column, units: Column, price: Column) -> Column:
    """per_unit when |billed| = price x units, per_line when |billed| = price."""
    charge = F.abs(billed)
    return (
        F.when(charge == price * units, F.lit("per_unit"))
        .when(charge == price, F.lit("per_line"))
        .otherwise(F.lit("off_schedule"))
    )


def charge_vs_list_price(enriched: DataFrame) -> DataFrame:
    x = enriched.where(
        F.col("list_price").isNotNull() & F.col("billed").isNotNull() & F.col("units").isNotNull()
    )
    return x.select(
        "file_id", "claim_seq", "line_seq", "procedure_code", "billed", "units", "list_price",
        charge_basis(F.col("billed"), F.col("units"), F.col("list_price")).alias("charge_basis"),
        (F.abs(F.col("billed")) - F.col("list_price") * F.col("units")).cast("decimal(24,4)").alias("difference"),
    )


def prebill_risk(fees: DataFrame, cpt: DataFrame) -> DataFrame:
    profiles = bounded_broadcast(
        cpt.select(
            F.col("cpt_code").alias("code"),
            F.lit(True).alias("__profiled"),
            "denial_risk_level",
            F.col("denial_rate_pct").cast("decimal(5,2)").alias("denial_rate_pct"),
            "top_carc_codes",
            "prevention_strategy",
        )
    )
    x = fees.join(profiles, "code", "left")
    return x.select(
        "practice", "code", F.col("price").cast("decimal(14,2)").alias("price"),
        F.coalesce(F.col("__profiled"), F.lit(False)).alias("profiled"),
        "denial_risk_level", "denial_rate_pct", "top_carc_codes", "prevention_strategy",
        money(F.col("price") * F.col("denial_rate_pct") / F.lit(100)).alias("expected_denied"),
    )


# Required columns of each lookup; the first is the table's key.
REQUIRED_COLUMNS = {
    "carc_codes": [
        "carc_code", "carc_description", "denial_type", "denial_category", "recovery_action",
        "route_to_department", "priority_tier",
    ],
    "rarc_codes": ["rarc_code", "rarc_description", "rarc_type", "action_required"],
    "cpt_profiles": [
        "cpt_code", "cpt_description", "specialty_category", "denial_risk_level", "top_carc_codes",
        "common_root_cause", "prevention_strategy", "recovery_potential",
    ],
}


def lookup_violations(name: str, table: DataFrame) -> DataFrame:
    """Duplicate keys and missing required values of one lookup table."""
    cols = REQUIRED_COLUMNS[name]
    key = cols[0]
    key_value = F.coalesce(F.col(key).cast("string"), F.lit(""))
    dups = (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(
            F.lit(name).alias("table_name"), key_value.alias("key_value"),
            F.lit(key).alias("column_name"), F.lit("duplicate key").alias("problem"),
        )
    )

    def missing(c: str) -> Column:
        v = F.col(c)
        bad = v.isNull()
        if c == key:
            bad = bad | (F.trim(v.cast("string")) == "")
        return F.when(bad, F.lit(c))

    flagged = table.select(
        key_value.alias("key_value"),
        F.filter(F.array(*[missing(c) for c in cols]), lambda c: c.isNotNull()).alias("__bad"),
    ).where(F.size("__bad") > 0)
    miss = flagged.select(
        F.lit(name).alias("table_name"), "key_value",
        F.explode("__bad").alias("column_name"), F.lit("missing value").alias("problem"),
    )
    return dups.unionByName(miss)


def validate_lookups(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in REQUIRED_COLUMNS:
        v = lookup_violations(name, tables[name])
        out = v if out is None else out.unionByName(v)
    return out


def lookup_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


# Reference SQL (DuckDB) over the tables registered as views under their names.

PREBILL_RISK_SQL = """
SELECT f.practice, f.code, f.price, p.cpt_code IS NOT NULL AS profiled, p.denial_risk_level, p.denial_rate_pct,
       p.top_carc_codes, p.prevention_strategy,
       CAST(round(f.price * p.denial_rate_pct * 0.01, 2) AS DECIMAL(14,2)) AS expected_denied
FROM fee_schedule f LEFT JOIN cpt_profiles p ON f.code = p.cpt_code
"""

LOOKUP_ROW_COUNTS_SQL = """
SELECT 'carc_codes' AS table_name, count(*) AS row_count FROM carc_codes
UNION ALL SELECT 'rarc_codes', count(*) FROM rarc_codes
UNION ALL SELECT 'cpt_profiles', count(*) FROM cpt_profiles
UNION ALL SELECT 'payer_rules', count(*) FROM payer_rules
"""
