"""Table access by name inside a folder of Parquet tables.

Every job reads its inputs through :func:`read_table`, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical column names of the claims table, in report order.
CLAIM_COLUMNS = [
    "Claim_ID", "Payer_ID", "CPT_Code", "Group_Code", "CARC_Code", "RARC_Code",
    "Balance_Amount", "Status", "Denial_Date", "Practice_Type",
]

CLAIM_TYPES = {
    "Balance_Amount": "decimal(14,2)",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def canonical_claims(df: DataFrame) -> DataFrame:
    """Claims in the canonical column names, mapping stored names ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name in CLAIM_COLUMNS:
        src = by_lower.get(name.lower())
        typ = CLAIM_TYPES.get(name, "string")
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


def read_claim_store(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_claims(read_table(spark, folder, "claim_store"))


def carc_lookup(carc: DataFrame) -> DataFrame:
    """Reason master in report column names."""
    return carc.select(
        F.col("carc_code").alias("CARC_Code"),
        F.col("carc_description").alias("CARC_Description"),
        F.col("group_code").alias("Group_Code"),
        F.col("denial_type").alias("Denial_Type"),
        F.col("denial_category").alias("Denial_Category"),
        F.col("recovery_action").alias("Recovery_Action"),
        F.col("route_to_department").alias("Route_To_Department"),
        F.col("avg_recovery_rate").cast("decimal(5,2)").alias("Avg_Recovery_Rate"),
        F.col("rework_cost_usd").cast("decimal(10,2)").alias("Rework_Cost_USD"),
        F.col("priority_tier").cast("int").alias("Priority_Tier"),
    )


def cpt_lookup(cpt: DataFrame) -> DataFrame:
    """Procedure profiles in report column names."""
    return cpt.select(
        F.col("cpt_code").alias("CPT_Code"),
        F.col("cpt_description").alias("CPT_Description"),
        F.col("specialty_category").alias("Specialty_Category"),
        F.col("denial_risk_level").alias("Denial_Risk_Level"),
        F.col("top_carc_codes").alias("Top_CARC_Codes"),
        F.col("top_rarc_codes").alias("Top_RARC_Codes"),
        F.col("denial_rate_pct").cast("decimal(5,2)").alias("Denial_Rate_Pct"),
        F.col("common_root_cause").alias("Common_Root_Cause"),
        F.col("prevention_strategy").alias("Prevention_Strategy"),
        F.col("recovery_potential").alias("Recovery_Potential"),
    )


def payer_rules_lookup(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.col("payer_id").alias("Payer_ID"),
        F.col("appeal_deadline_days").cast("int").alias("Appeal_Deadline_Days"),
        F.col("payer_yield_rate").cast("decimal(5,4)").alias("Payer_Yield_Rate"),
    )


class Lookups:
    """The small dimension tables a run joins, read once from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.carc = carc_lookup(read_table(spark, folder, "carc_codes"))
        self.cpt = cpt_lookup(read_table(spark, folder, "cpt_profiles"))
        self.rules = payer_rules_lookup(read_table(spark, folder, "payer_rules"))
        self.rarc_raw = read_table(spark, folder, "rarc_codes")
        self.carc_raw = read_table(spark, folder, "carc_codes")
        self.cpt_raw = read_table(spark, folder, "cpt_profiles")
        self.aliases = read_table(spark, folder, "reason_aliases")
