"""Procedure x reason intelligence: each profiled procedure with its usual reasons.

Works on the two lookup tables only: the procedure's comma list of usual
reasons is exploded, trimmed and matched to the reason master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.values import HUNDREDTH
from remitflow.operators.lookups import bounded_broadcast

MATRIX_COLUMNS = [
    "CPT_Code", "CPT_Description", "Specialty_Category", "Denial_Risk_Level", "Denial_Rate_Pct",
    "Common_Root_Cause", "Prevention_Strategy", "Recovery_Potential", "CARC_Code",
    "CARC_Description", "Denial_Type", "Denial_Category", "Recovery_Action",
    "Route_To_Department", "Avg_Recovery_Rate", "Rework_Cost_USD", "Priority_Tier",
]

TARGET_COLUMNS = [
    "CPT_Code", "CPT_Description", "Specialty_Category", "Denial_Rate_Pct", "Recovery_Potential",
    "CARC_Code", "Denial_Category", "Avg_Recovery_Rate", "Rework_Cost_USD",
    "Route_To_Department", "Recovery_ROI_Score", "Recovery_Action",
]


def procedure_reason_matrix(cpt: DataFrame, carc: DataFrame) -> DataFrame:
    items = cpt.select("*", F.explode(F.split("Top_CARC_Codes", ",")).alias("__item")).withColumn(
        "__item", F.trim("__item")
    )
    m = items.join(bounded_broadcast(carc.drop("Group_Code")), F.col("__item") == F.col("CARC_Code"), "inner")
    return m.select(*MATRIX_COLUMNS)


def high_value_targets(cpt: DataFrame, carc: DataFrame) -> DataFrame:
    m = procedure_reason_matrix(cpt, carc).where(
        F.col("Recovery_Potential").isin("HIGH", "MEDIUM")
        & (F.col("Denial_Type") == "SOFT")
        & (F.col("Priority_Tier") <= 2)
    )
    score = F.round(F.col("Denial_Rate_Pct") * F.col("Avg_Recovery_Rate") * F.lit(HUNDREDTH), 2).cast("decimal(5,2)")
    return m.withColumn("Recovery_ROI_Score", score).select(*TARGET_COLUMNS)


# Reference SQL (DuckDB) over the tables registered as views under their names.

PROCEDURE_REASON_MATRIX_SQL = """
SELECT p.cpt_code AS CPT_Code, p.cpt_description AS CPT_Description, p.specialty_category AS Specialty_Category,
       p.denial_risk_level AS Denial_Risk_Level, p.denial_rate_pct AS Denial_Rate_Pct,
       p.common_root_cause AS Common_Root_Cause, p.prevention_strategy AS Prevention_Strategy,
       p.recovery_potential AS Recovery_Potential, c.carc_code AS CARC_Code, c.carc_description AS CARC_Description,
       c.denial_type AS Denial_Type, c.denial_category AS Denial_Category, c.recovery_action AS Recovery_Action,
       c.route_to_department AS Route_To_Department, c.avg_recovery_rate AS Avg_Recovery_Rate,
       c.rework_cost_usd AS Rework_Cost_USD, c.priority_tier AS Priority_Tier
FROM (SELECT *, unnest(string_split(top_carc_codes, ',')) AS item FROM cpt_profiles) p
JOIN carc_codes c ON trim(p.item) = c.carc_code
"""

HIGH_VALUE_TARGETS_SQL = f"""
SELECT CPT_Code, CPT_Description, Specialty_Category, Denial_Rate_Pct, Recovery_Potential, CARC_Code,
       Denial_Category, Avg_Recovery_Rate, Rework_Cost_USD, Route_To_Department,
       CAST(round(Denial_Rate_Pct * Avg_Recovery_Rate * 0.01, 2) AS DECIMAL(5,2)) AS Recovery_ROI_Score,
       Recovery_Action
FROM ({PROCEDURE_REASON_MATRIX_SQL})
WHERE Recovery_Potential IN ('HIGH', 'MEDIUM') AND Denial_Type = 'SOFT' AND Priority_Tier <= 2
"""
