"""Whole runs that write tables and reports, and the 835 export round trip.

Each run takes the folder of input tables and writes under an output folder
it is given (or, when none is given, a fresh folder under the session's
checkpoint folder), never over its inputs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import catalogs, load_runs, loader, remit_tables, scoring, stored_claims
from remitflow.operators.export import export_transactions
from remitflow.operators.remit_tables import ensure_text
from remitflow.plans import remit_jobs
from remitflow.sources.files import LISTING_COLUMNS, accepted_files, latest_folder, path_exists, scan_folders
from remitflow.sources.reports import write_csv_report
from remitflow.sources.scratch import materialize, scratch_path
from remitflow.sources.tables import (
    CLAIM_COLUMNS,
    canonical_claims,
    carc_lookup,
    cpt_lookup,
    payer_rules_lookup,
    read_claim_store,
    read_table,
    table_path,
)

REMITTANCE_TABLES = [
    "remittances", "claim_payments", "service_lines", "claim_adjustments", "line_remarks",
    "provider_balance_adjustments", "audit_envelopes",
]


def remittance_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The seven remittance tables of a file listing, parsing each file once.

    The decoded texts and the claims' texts are written once to the checkpoint
    folder and every table is derived from those copies.
    """
    texts = materialize(ensure_text(files), "remit-texts")
    claims = materialize(remit_tables.claim_rows(texts), "remit-claims")
    return {
        "remittances": remit_tables.remittances(texts),
        "claim_payments": remit_tables.claim_payments(claims),
        "service_lines": remit_tables.service_lines(claims),
        "claim_adjustments": remit_tables.claim_adjustments(claims),
        "line_remarks": remit_tables.line_remarks(claims),
        "provider_balance_adjustments": remit_tables.provider_balance_adjustments(texts),
        "audit_envelopes": remit_tables.audit_envelopes(texts),
    }


def write_remittance_tables(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the seven tables as Parquet under out_dir; one row per table with its count."""
    tables = remittance_tables(remit_jobs.remit_files(spark, folder))
    counts = None
    for name in REMITTANCE_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def load_remittance_tables(spark: SparkSession, folder: str) -> DataFrame:
    return write_remittance_tables(spark, folder, scratch_path(spark, "remittance-tables"))


def export_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return export_transactions(
        tables["remittances"], tables["claim_payments"], tables["service_lines"],
        tables["claim_adjustments"], tables["line_remarks"], tables["provider_balance_adjustments"],
    )


def export_remittances(spark: SparkSession, folder: str) -> DataFrame:
    """One 835 text per transaction rendered from the loaded tables."""
    return export_from_tables(remittance_tables(remit_jobs.remit_files(spark, folder)))


# Columns that only number rows within their file or claim.
SEQUENCE_COLUMNS = {"file_id", "txn_seq", "claim_seq", "line_seq", "cas_seq", "triplet", "lq_seq"}


def _comparable(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in SEQUENCE_COLUMNS:
            continue
        c = F.col(f.name)
        cols.append((F.coalesce(c, F.lit("")) if f.dataType.simpleString() == "string" else c).alias(f.name))
    return df.select(*cols)


def round_trip_report(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows of the first set missing in the second, extra rows there, and rows in both, with repeats.

    Equal rows of both sets are counted together, so each table is read and shuffled once.
    """
    out = None
    for name in ["claim_payments", "service_lines", "claim_adjustments"]:
        a, b = _comparable(first[name]), _comparable(second[name])
        both = a.withColumns({"__a": F.lit(1), "__b": F.lit(0)}).unionByName(b.withColumns({"__a": F.lit(0), "__b": F.lit(1)}))
        counts = both.groupBy(*a.columns).agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b"))
        matched = F.least("__a", "__b")
        row = counts.agg(*[
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(c)
            for c, n in [("missing", F.col("__a") - matched), ("extra", F.col("__b") - matched), ("matched", matched)]
        ]).select(F.lit(name).alias("table_name"), "missing", "extra", "matched")
        out = row if out is None else out.unionByName(row)
    return out


def remit_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the loaded tables to 835 text, load that text again and compare."""
    first = remittance_tables(remit_jobs.remit_files(spark, folder))
    exported = materialize(export_from_tables(first), "remit-export")
    relisted = exported.select(
        (F.col("file_id") * F.lit(1_000_000) + F.coalesce(F.col("txn_seq"), F.lit(-1)) + F.lit(1)).alias("file_id"),
        F.lit("/export/export.edi").alias("path"),
        F.lit("export").alias("practice_type"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(0).alias("load_run"),
        F.regexp_replace("text", "[\r\n]", "").alias("text"),
    )
    claims = remit_tables.claim_rows(relisted)
    second = {
        "claim_payments": remit_tables.claim_payments(claims),
        "service_lines": remit_tables.service_lines(claims),
        "claim_adjustments": remit_tables.claim_adjustments(claims),
    }
    return round_trip_report(first, second)


class LookupViolation(RuntimeError):
    """Raised when a lookup table breaks its key or required-value rules."""


def seed_rules(claims: DataFrame, rules_path: str) -> DataFrame:
    """The payer rules at a path; without a table there, default rules for every payer are written first."""
    spark = claims.sparkSession
    if not path_exists(spark, rules_path):
        stored_claims.seed_payer_rules(claims).select(
            F.col("Payer_ID").alias("payer_id"),
            F.col("Appeal_Deadline_Days").alias("appeal_deadline_days"),
            F.col("Payer_Yield_Rate").alias("payer_yield_rate"),
        ).write.mode("errorifexists").parquet(rules_path)
    return payer_rules_lookup(spark.read.parquet(rules_path))


def load_new_files(spark: SparkSession, store: DataFrame, listing: DataFrame, out: str, stamp: str) -> dict[str, str]:
    """Merge the files of a listing into the stored claims kept under ``out``.

    The claims of the last run there are the starting point, or ``store`` in
    the first run. The new table keeps each claim's place in load order, so a
    run reads that table and its own files and never the history. The claim
    versions go to a log with one partition per load run, and records with an
    unreadable balance to a table of rejects. Returns the written paths.
    """
    before = latest_folder(spark, f"{out}/claims_*")
    snapshot = spark.read.parquet(before) if before else load_runs.first_snapshot(store)
    records = materialize(loader.claim_records(listing), "claim-records")
    paths = {"versions": f"{out}/claim_version_log", "rejects": f"{out}/rejected_claims_{stamp}", "claims": f"{out}/claims_{stamp}"}
    append_version_log(records, paths["versions"])
    loader.rejected_claims(records).write.mode("errorifexists").parquet(paths["rejects"])
    merged = load_runs.fold_versions(snapshot, records).withColumn("from_files", F.col("load_run").isNotNull())
    merged.write.mode("errorifexists").parquet(paths["claims"])
    return paths


def merge_claim_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored claims with all files merged in, as a first run into a fresh folder leaves them."""
    paths = load_new_files(spark, read_claim_store(spark, folder), remit_jobs.remit_files(spark, folder), scratch_path(spark, "merge"), "merged")
    return spark.read.parquet(paths["claims"]).select(*CLAIM_COLUMNS, "from_files")


def load_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The claims of all files, loaded into an empty store in a fresh folder."""
    nothing = read_claim_store(spark, folder).limit(0)
    paths = load_new_files(spark, nothing, remit_jobs.remit_files(spark, folder), scratch_path(spark, "load"), "loaded")
    return spark.read.parquet(paths["claims"]).select(*CLAIM_COLUMNS)


def seed_payer_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Default rules for every payer of the stored claims, written to a lookup store that has none."""
    return seed_rules(read_claim_store(spark, folder), table_path(scratch_path(spark, "rules"), "payer_rules"))


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """What is wrong with the lookups; they are copied to a fresh lookup store only if nothing is."""
    tables = {n: read_table(spark, folder, n) for n in catalogs.REQUIRED_COLUMNS}
    violations = materialize(catalogs.validate_lookups(tables), "lookup-violations")
    if violations.isEmpty():
        copy_lookups(tables, scratch_path(spark, "lookups"))
    return violations


def run_denial_analysis_job(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    rules_path: str | None = None,
    stamp: str | None = None,
    files: DataFrame | None = None,
) -> dict[str, str]:
    """The full run: refresh lookups, merge files into the store, write reports.

    ``files`` is the listing of remittance files to load (for example from
    ``sources.files.scan_folders``); by default the folder's remit_files.

    1. The folder's lookups are validated and copied to the run's lookup store;
       any violation stops the run before anything is written.
    2. The files are merged into the claims of the last run (see
       :func:`load_new_files`), into a new folder.
    3. Payer rules are read from rules_path (default: the folder's payer_rules);
       when no table exists there, default rules for every payer on the merged
       claims are written there first, and an existing one is left as is.
    4. The detail report (sorted by Financial_Priority) and the procedure
       rollup are written as CSV report folders named with the run's stamp.
    Returns the written paths by name; ``detail_rows`` has the detail as Parquet.
    """
    out = out_dir.rstrip("/")
    stamp = stamp or _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    lookups = f"{out}/lookups"
    refresh_lookups(spark, folder, lookups)
    listing = files if files is not None else remit_jobs.remit_files(spark, folder)
    paths = load_new_files(spark, read_claim_store(spark, folder), listing, out, stamp)
    claims = canonical_claims(spark.read.parquet(paths["claims"]))
    rules_path = rules_path or table_path(folder, "payer_rules")
    rules = seed_rules(claims, rules_path)

    carc, cpt = carc_lookup(read_table(spark, lookups, "carc_codes")), cpt_lookup(read_table(spark, lookups, "cpt_profiles"))
    scored = materialize(scoring.score(claims, carc, cpt, rules), "scored")
    detail_rows = f"{out}/detailed_denials_{stamp}"
    scoring.denial_detail(scored).write.mode("errorifexists").parquet(detail_rows)
    detail = write_csv_report(spark.read.parquet(detail_rows), f"{detail_rows}.csv", [("Financial_Priority", False)])
    rollup = scoring.procedure_rollup(scored, keep_order_key=True)
    rollup_path = write_csv_report(
        rollup,
        f"{out}/rollup_denials_{stamp}.csv",
        [("__expected_raw", True), ("CPT_Code", False)],
        [c for c in rollup.columns if c != "__expected_raw"],
    )
    return {"rules": rules_path, **paths, "detail_rows": detail_rows, "detail": detail, "rollup": rollup_path}


def run_denial_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The detail report of a full run into a fresh folder."""
    return spark.read.parquet(run_denial_analysis_job(spark, folder, scratch_path(spark, "denial-analysis"))["detail_rows"])


def replay_load_runs_job(
    spark: SparkSession, folder: str, out_dir: str, landing: Sequence[str] = (), stamp: str = "replayed"
) -> dict[str, str]:
    """Load the files of every load run into the stored claims, one run after another, and report each run's changes.

    ``landing`` names folders with further files, which load after the listed
    ones; a missing folder is left out with a warning. All files are parsed
    once. Every run replaces the procedure lookup under ``out_dir`` and loads
    the reason and remark lookups if there are none. Payer rules are seeded
    there at the end if none exist. Returns the written paths; ``report`` has one row per run.
    """
    out = out_dir.rstrip("/")
    lookups = f"{out}/lookups"
    listing = remit_jobs.remit_files(spark, folder)
    if landing:
        last = listing.agg(F.max("load_run")).first()[0] or 0
        listing = listing.select(*LISTING_COLUMNS).unionByName(scan_folders(spark, list(landing), last + 1))
    store, files = read_claim_store(spark, folder), accepted_files(listing)
    runs = files.select("load_run").distinct().count()
    tables = valid_lookups(spark, folder)
    for _ in range(runs):
        copy_lookups(tables, lookups)
    records = materialize(loader.claim_records(listing), "claim-records")
    paths = {"report": f"{out}/load_runs_{stamp}", "rejects": f"{out}/rejected_claims_{stamp}", "rules": table_path(lookups, "payer_rules")}
    rejected = loader.rejected_claims(records).join(files.select("file_id", "load_run"), "file_id")
    rejected.write.mode("errorifexists").partitionBy("load_run").parquet(paths["rejects"])
    paths |= {"versions": f"{out}/claim_version_log", "claims": f"{out}/claims_{stamp}"}
    append_version_log(records, paths["versions"])
    load_runs.fold_versions(load_runs.first_snapshot(store), records).write.mode("errorifexists").parquet(paths["claims"])
    seed_rules(canonical_claims(spark.read.parquet(paths["claims"])), paths["rules"])
    load_runs.run_changes(store, files, records).write.mode("errorifexists").parquet(paths["report"])
    return paths


def replay_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What every load run added, replaced and changed, and the stored claims after it."""
    return spark.read.parquet(replay_load_runs_job(spark, folder, scratch_path(spark, "load-runs"))["report"])


#: Files that had arrived before this time are in the first of two snapshots.
SNAPSHOT_TIME = "2025-01-01 00:00:00"


def compact_claim_log(spark: SparkSession, folder: str, arrived_before: str = SNAPSHOT_TIME) -> DataFrame:
    """The stored claims with all files merged in, by way of a snapshot.

    The first run writes a snapshot of the claims with the files that had
    arrived before a time. The second reads only that snapshot and the other
    files, and writes a new one. Each claim keeps the place of its version in load order.
    """
    listing = remit_jobs.remit_files(spark, folder)
    early = F.col("modified_at") < F.lit(arrived_before).cast("timestamp_ntz")
    snapshot = load_runs.first_snapshot(read_claim_store(spark, folder))
    for files in (listing.where(early), listing.where(~early)):
        snapshot = materialize(load_runs.fold_versions(snapshot, loader.claim_records(files)), "claim-snapshot")
    return snapshot.drop("file_id")


def valid_lookups(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The lookup tables of a folder; a :class:`LookupViolation` if they break their key or required-value rules."""
    tables = {n: read_table(spark, source, n) for n in catalogs.REQUIRED_COLUMNS}
    if catalogs.validate_lookups(tables).limit(1).count() > 0:
        raise LookupViolation(f"lookup tables of {source} break their rules")
    return tables


def copy_lookups(tables: dict[str, DataFrame], store: str) -> dict[str, str]:
    """Write lookup tables to a store; see :func:`refresh_lookups`."""
    spark = tables["cpt_profiles"].sparkSession
    tables["cpt_profiles"].write.mode("overwrite").parquet(table_path(store, "cpt_profiles"))
    load_masters = not path_exists(spark, table_path(store, "carc_codes"))
    if load_masters:
        for name in ("carc_codes", "rarc_codes"):
            tables[name].write.mode("overwrite").parquet(table_path(store, name))
    masters = "loaded" if load_masters else "kept"
    return {"cpt_profiles": "replaced", "carc_codes": masters, "rarc_codes": masters}


def refresh_lookups(spark: SparkSession, source: str, store: str) -> dict[str, str]:
    """Copy the lookup tables of source into the lookup store a run reads.

    The procedure profiles are replaced on every refresh. The reason and
    remark masters are written only when the store has no reason master yet,
    so local edits to them survive later refreshes. Nothing is written when
    the source lookups break their key or required-value rules. Returns what
    happened to each table: 'replaced', 'loaded' or 'kept'.
    """
    if source.rstrip("/") == store.rstrip("/"):
        raise ValueError("the lookup store must differ from the source folder")
    return copy_lookups(valid_lookups(spark, source), store)


def append_version_log(records: DataFrame, log_path: str) -> None:
    """Add the good claim versions of some loader runs to the version log.

    The log holds whole claim rows with their load order, as Parquet
    partitioned by load_run. Each write overwrites only the load_run
    partitions present in records, so a retried or repeated run replaces its
    own versions and never duplicates them.
    """
    cols = [c for c in loader.CLAIM_COLUMNS_FOR_VERSIONS if c != "load_run"]
    (
        records.where(F.col("balance_ok"))
        .select(*cols, "load_run")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("load_run")
        .parquet(log_path)
    )


def next_load_run(spark: SparkSession, log_path: str) -> int:
    """The first load run number after those in the version log; 1 without a log."""
    if not path_exists(spark, log_path):
        return 1
    return (spark.read.parquet(log_path).agg(F.max("load_run")).first()[0] or 0) + 1


def claims_from_log(spark: SparkSession, store: DataFrame, log_path: str) -> DataFrame:
    """The stored claims with the log's winning versions merged in (last write wins)."""
    log = spark.read.parquet(log_path)
    return loader.merge_versions_into_store(store, log.withColumn("balance_ok", F.lit(True)))
