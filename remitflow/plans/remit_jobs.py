"""Jobs over the remittance file listing (remit_files) and the catalogs.

Each job takes (spark, folder) where folder holds the Parquet tables, reads
remit_files (one row per landed file, bytes included) and returns a lazy
DataFrame. Parsing is a narrow map over files; only aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators import accounting, catalogs, denial_risk, ledger, loader, profiles, remit_reports, remit_tables, submissions
from remitflow.operators.segments import segment_rows
from remitflow.sources.files import accepted_files, file_inventory, read_listing
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import Lookups, read_claim_store, read_table


def remit_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing(spark, folder)


def remit_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Remittance claim rows of all accepted files."""
    return remit_tables.claim_rows(remit_files(spark, folder))


def claim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.claim_accounts(remit_claims(spark, folder))


def remittance_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files the loader accepts as 835 remittances, with their practice."""
    return file_inventory(remit_files(spark, folder))


def remittance_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segment_rows(remit_files(spark, folder))


def parse_claim_versions(spark: SparkSession, folder: str) -> DataFrame:
    return loader.parse_claim_versions(remit_files(spark, folder))


def rejected_claims(spark: SparkSession, folder: str) -> DataFrame:
    return loader.rejected_claims(loader.claim_records(remit_files(spark, folder)))


def load_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims table from all accepted files: last good version per claim ID."""
    return loader.latest_versions(loader.claim_records(remit_files(spark, folder)))


def claim_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return loader.version_history(loader.claim_records(remit_files(spark, folder)))


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    return loader.resubmission_changes(loader.claim_records(remit_files(spark, folder)))


def appeal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Denied claims that came back paid in later versions, per payer and reason."""
    return loader.appeal_outcomes(loader.claim_records(remit_files(spark, folder)))


def merge_claim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored claims with the files' winning versions upserted."""
    return loader.merge_versions_into_store(
        read_claim_store(spark, folder), loader.claim_records(remit_files(spark, folder))
    )


def remittances(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.remittances(remit_files(spark, folder))


def claim_payments(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.claim_payments(remit_claims(spark, folder))


def service_lines(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.service_lines(remit_claims(spark, folder))


def claim_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.claim_adjustments(remit_claims(spark, folder))


def line_remarks(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.line_remarks(remit_claims(spark, folder))


def provider_balance_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.provider_balance_adjustments(remit_files(spark, folder))


def audit_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return remit_tables.audit_envelopes(remit_files(spark, folder))


def reconcile_claims(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.reconcile_claims(claim_accounts(spark, folder))


def payment_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.payment_waterfall(claim_accounts(spark, folder))


def recoverable_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.recoverable_adjustments(claim_accounts(spark, folder))


def route_denials(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return accounting.route_denials(claim_accounts(spark, folder), lk.carc).select(*accounting.ROUTE_COLUMNS)


def department_workload(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return accounting.department_workload(accounting.route_denials(claim_accounts(spark, folder), lk.carc))


def denied_line_detail(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return accounting.denied_line_detail(accounting.denied_lines(remit_claims(spark, folder)), lk.carc, lk.cpt)


def modifier_denial_rates(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.modifier_denial_rates(accounting.denied_lines(remit_claims(spark, folder)))


def enrich_remarks(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return accounting.enrich_remarks(claim_accounts(spark, folder), lk.rarc_raw)


def remark_pairing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    lk = Lookups(spark, folder)
    return accounting.remark_pairing_gaps(claim_accounts(spark, folder), lk.rarc_raw)


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.reconcile_payments(remit_reports.transaction_summaries(remit_files(spark, folder)))


def payer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.payer_scorecard(remit_reports.transaction_summaries(remit_files(spark, folder)))


def practice_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.practice_scorecard(remit_reports.file_summaries(remit_files(spark, folder)))


def provider_adjustment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.provider_adjustment_summary(provider_balance_adjustments(spark, folder))


def payer_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.payer_identity_check(
        remittances(spark, folder), read_table(spark, folder, "payer_directory")
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.duplicate_deliveries(accepted_files(remit_files(spark, folder)))


def late_remittances(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.late_remittances(remit_files(spark, folder))


def approx_distinct_patients_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.approx_distinct_patients_by_payer(remit_claims(spark, folder))


def reason_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.reason_code_frequency(
        claim_adjustments(spark, folder),
        read_table(spark, folder, "carc_codes"),
        read_table(spark, folder, "reason_aliases"),
    )


def enriched_lines(spark: SparkSession, folder: str, *wanted: str) -> DataFrame:
    return catalogs.line_catalog_enrichment(
        catalogs.lines_with_context(remit_claims(spark, folder), *wanted),
        read_table(spark, folder, "practices"),
        read_table(spark, folder, "payer_directory"),
        read_table(spark, folder, "fee_schedule"),
    )


def line_catalog_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_lines(spark, folder).select(*catalogs.ENRICHMENT_COLUMNS)


def charge_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.charge_vs_list_price(enriched_lines(spark, folder, "procedure_code", "billed", "units"))


def claim_status_mix_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return remit_reports.claim_status_mix_by_payer(remit_claims(spark, folder))


def net_recoverable_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every remittance posted once to its claim, and the money still recoverable."""
    return ledger.net_recoverable_balances(ledger.postings(remit_files(spark, folder)))


def underpaid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines for which a payer allowed less than it usually does."""
    return ledger.underpaid_lines(materialize(ledger.postings(remit_files(spark, folder)), "postings"))


def backtest_recovery_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted recovery of denied claims against what was paid on them later."""
    lk, files = Lookups(spark, folder), remit_files(spark, folder)
    posted = materialize(ledger.postings(files).drop("lines"), "postings")
    return ledger.backtest_recovery_estimates(posted, files, lk.carc, lk.cpt, lk.rules)


def payer_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How long each payer takes to answer claims, by month."""
    return ledger.payer_turnaround(remit_claims(spark, folder))


def build_procedure_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Denial rate, usual reasons and usual remarks of every procedure in the remittances."""
    lk = Lookups(spark, folder)
    return profiles.build_procedure_profiles(profiles.coded_lines(profiles.claim_codes(remit_claims(spark, folder)), lk.aliases), lk.cpt)


def track_submitted_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim sent to a payer, with its answer or the time it has been waiting."""
    return ledger.track_submitted_claims(read_table(spark, folder, "claim_submissions"), ledger.postings(remit_files(spark, folder)))


def roll_forward_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """The money that each payer owes, carried from month to month."""
    return ledger.roll_forward_receivables(read_table(spark, folder, "claim_submissions"), ledger.postings(remit_files(spark, folder)))


def review_unsubmitted_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim that is ready but not sent, with what could get it denied."""
    measured = build_procedure_profiles(spark, folder)
    return submissions.review_unsubmitted_claims(read_table(spark, folder, "claim_submissions"), measured, Lookups(spark, folder).cpt)


def predict_denials(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each newer or unsent claim is to be denied."""
    return denial_risk.predict_denials(read_table(spark, folder, "claim_submissions"), ledger.postings(remit_files(spark, folder)))
