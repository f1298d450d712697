"""Jobs over the stored claims table and the lookups.

Each job takes (spark, folder) where folder holds the Parquet tables
claim_store, carc_codes, cpt_profiles, payer_rules, rarc_codes and
reason_aliases, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitflow import AS_OF
from remitflow.operators import catalogs, scoring, stored_claims, targets, worklist
from remitflow.sources.tables import Lookups, read_claim_store, read_table


def scored_store(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    lk = Lookups(spark, folder)
    return scoring.score(read_claim_store(spark, folder), lk.carc, lk.cpt, lk.rules, as_of)


def denial_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored claim scored and ranked (the detail report)."""
    return scoring.denial_detail(scored_store(spark, folder))


def procedure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Recoverable money per procedure code."""
    return scoring.procedure_rollup(scored_store(spark, folder))


def practice_payer_reason_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.practice_payer_reason_rollup(scored_store(spark, folder))


def denial_aging_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.denial_aging_by_payer(scored_store(spark, folder))


def work_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Appealable denials, valued, ranked and routed."""
    lk = Lookups(spark, folder)
    return worklist.work_queue(read_claim_store(spark, folder), lk.carc, lk.cpt, lk.rules)


def schedule_appeals(spark: SparkSession, folder: str) -> DataFrame:
    """A plan of open appeals by department and day."""
    lk = Lookups(spark, folder)
    return worklist.schedule_appeals(read_claim_store(spark, folder), lk.carc, lk.rules)


def appealable_denials(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return worklist.appealable_denials(read_claim_store(spark, folder), lk.rules)


def expired_appeals(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return worklist.expired_appeals(read_claim_store(spark, folder), lk.rules)


def procedure_reason_matrix(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return targets.procedure_reason_matrix(lk.cpt, lk.carc)


def high_value_targets(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return targets.high_value_targets(lk.cpt, lk.carc)


def global_priority_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return scoring.global_priority(read_claim_store(spark, folder), lk.rules)


def top_denials_with_ties(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    lk = Lookups(spark, folder)
    return scoring.top_with_ties(read_claim_store(spark, folder), lk.rules, k)


def normalize_denial_dates(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.normalize_denial_dates(read_claim_store(spark, folder))


def denial_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.denial_trend_by_month(read_claim_store(spark, folder))


def classify_preventability(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.classify_preventability(read_claim_store(spark, folder))


def preventable_share_by_practice(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.preventable_share_by_practice(read_claim_store(spark, folder))


def normalize_reason_codes(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.normalize_reason_codes(read_claim_store(spark, folder), Lookups(spark, folder).aliases)


def payer_denial_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.payer_denial_patterns(read_claim_store(spark, folder))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return stored_claims.unmatched_codes(
        read_claim_store(spark, folder), lk.carc_raw, lk.cpt_raw, read_table(spark, folder, "payer_rules")
    )


def usual_reason_check(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.usual_reason_check(read_claim_store(spark, folder), Lookups(spark, folder).cpt_raw)


def claim_store_quality(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.claim_store_quality(read_claim_store(spark, folder), Lookups(spark, folder).aliases)


def distinct_payers(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.distinct_payers(read_claim_store(spark, folder))


def seed_payer_rules(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.seed_payer_rules(read_claim_store(spark, folder))


def approx_balance_quantiles_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return stored_claims.approx_balance_quantiles_by_payer(read_claim_store(spark, folder))


def lookup_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.validate_lookups(lookup_tables(spark, folder, catalogs.REQUIRED_COLUMNS))


def lookup_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.lookup_row_counts(
        lookup_tables(spark, folder, ["carc_codes", "rarc_codes", "cpt_profiles", "payer_rules"])
    )


def prebill_risk(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.prebill_risk(read_table(spark, folder, "fee_schedule"), read_table(spark, folder, "cpt_profiles"))


def appeal_deadline_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Open appeals per payer and deadline week, with the value at stake."""
    lk = Lookups(spark, folder)
    return worklist.appeal_deadline_calendar(read_claim_store(spark, folder), lk.rules)
