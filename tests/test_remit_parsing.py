"""The Spark 835 parsers give exactly the rows of a plain file-at-a-time reader."""

import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitflow.operators import accounting, profiles, remit_tables
from remitflow.operators.export import export_transactions
from remitflow.plans import remit_jobs
from remitflow.plans.pipeline import round_trip_report
from tests import bruteforce_remit as bf


def listing(folder):
    return pq.read_table(os.path.join(folder, "remit_files.parquet")).to_pylist()


def norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def expected(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_rows(df, rows):
    got, want = spark_rows(df), expected(rows)
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    assert len(got) == len(want) and not missing and not extra, (len(got), len(want), missing, extra)


TABLES = {
    "remittances": bf.remittances,
    "claim_payments": bf.claim_payments,
    "service_lines": bf.service_lines,
    "claim_adjustments": bf.claim_adjustments,
    "line_remarks": bf.line_remarks,
    "provider_balance_adjustments": bf.provider_balance_adjustments,
    "audit_envelopes": bf.audit_envelopes,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_remittance_tables(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_rows(getattr(remit_jobs, name)(spark, folder), TABLES[name](listing(folder)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_segments(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for f in listing(folder):
        if bf.accepted(f["path"]):
            want += [(f["file_id"], i, e[0], e) for i, e in enumerate(bf.segments_of(f["content"]))]
    assert_rows(remit_jobs.remittance_segments(spark, folder), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_inventory(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for f in listing(folder):
        if bf.accepted(f["path"]):
            try:
                f["content"].decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            want.append((f["file_id"], f["path"], bf.practice_of(f["path"]), f["load_run"], len(f["content"]), valid))
    assert_rows(remit_jobs.remittance_file_inventory(spark, folder), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_claim_versions(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [
        (r["file_id"], r["claim_seq"], *[r[k] for k in bf.CLAIM_KEYS], r["balance_ok"])
        for r in bf.claim_records(listing(folder))
    ]
    assert_rows(remit_jobs.parse_claim_versions(spark, folder), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejected_claims(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [
        (r["file_id"], r["claim_seq"], r["path"], r["Claim_ID"], r["raw_balance"], "non-numeric balance")
        for r in bf.claim_records(listing(folder)) if not r["balance_ok"]
    ]
    assert_rows(remit_jobs.rejected_claims(spark, folder), want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_claims(spark, request, which):
    folder = request.getfixturevalue(which)
    table = bf.load_claims(listing(folder))
    assert_rows(remit_jobs.load_claims(spark, folder), [tuple(v[k] for k in bf.CLAIM_KEYS) for v in table.values()])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_claim_store(spark, request, which):
    folder = request.getfixturevalue(which)
    loaded = bf.load_claims(listing(folder))
    merged = {}
    for r in pq.read_table(os.path.join(folder, "claim_store.parquet")).to_pylist():
        merged[r["claim_id"]] = (*[r[k.lower()] for k in bf.CLAIM_KEYS], False)
    for cid, v in loaded.items():
        merged[cid] = (*[v[k] for k in bf.CLAIM_KEYS], True)
    assert_rows(remit_jobs.merge_claim_store(spark, folder), list(merged.values()))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_recoverable_adjustments_parse_a_claim_once(spark):
    """A made-up file. A filter on the parsed claim would be moved below the parsing and repeat it."""
    text = "ST*835*1~CLP*A*4*10.00*0.00~CAS*CO*16*10.00~SVC*HC:1*10.00*0.00~CAS*CO*16*10.00~SE*6*1~"
    files = spark.createDataFrame([(1, "/p/a.edi", "p", None, 1, text)], "file_id long, path string, practice_type string, modified_at timestamp_ntz, load_run int, text string")
    found = accounting.recoverable_adjustments(accounting.claim_accounts(remit_tables.claim_rows(files)))
    assert [(r.level, r.reason_code) for r in found.collect()] == [("line", "16")]
    assert "Filter" not in _plan(found)


def test_envelope_audit_cuts_a_text_into_segments_once(spark):
    files = spark.createDataFrame([(1, "/p/a.edi", "ST*835*1~SE*2*1~")], "file_id long, path string, text string")
    assert len(re.findall(r"split\(text#\d+, ~, ", _plan(remit_tables.audit_envelopes(files)))) == 1


def _made_up_files(spark):
    """One made-up file, from a leaf that is easy to count in a plan."""
    text = "ST*835*1~CLP*A*4*10.00*0.00~SVC*HC:1:25*10.00*0.00~DTM*472*20240101~CAS*CO*16*10.00~LQ*HE*M1~SE*7*1~"
    return spark.range(1).selectExpr(
        "id AS file_id", "'/p/a.edi' AS path", "'p' AS practice_type", "timestamp_ntz'2024-01-01' AS modified_at", "1 AS load_run", f"'{text}' || id AS text"
    )


def test_denied_lines_read_only_the_fields_they_need(spark):
    lines = accounting.denied_lines(remit_tables.claim_rows(_made_up_files(spark)))
    assert [(r.procedure_code, r.has_modifier, r.reason_code, r.denied_amount) for r in lines.collect()] == [("1", True, "16", 10)]
    assert "line_ref" not in _plan(lines)


def test_reconciliation_reads_only_the_charges_of_lines(spark):
    checked = accounting.reconcile_claims(accounting.claim_accounts(remit_tables.claim_rows(_made_up_files(spark))))
    assert [(r.line_billed, r.balanced_by) for r in checked.collect()] == [(10, "line")]
    assert "line_ref" not in _plan(checked)


def _cuts_into_all_segments(df):
    return re.findall(r"split\([^,()]+, ~, ", _plan(df))


def test_department_workload_builds_only_the_segments_it_reads(spark):
    carc = spark.createDataFrame([("16", "Coding")], "CARC_Code string, Route_To_Department string")
    routed = accounting.route_denials(accounting.claim_accounts(remit_tables.claim_rows(_made_up_files(spark))), carc)
    work = accounting.department_workload(routed)
    assert [(r.department, r.n_claims, r.recoverable_amount) for r in work.collect()] == [("Coding Review", 1, 10)]
    assert not _cuts_into_all_segments(work)


def test_procedure_profiles_parse_the_lines_of_a_claim_once(spark):
    aliases = spark.createDataFrame([("X16", "16")], "code string, maps_to string")
    lines = profiles.coded_lines(accounting.claim_accounts(remit_tables.claim_rows(_made_up_files(spark))), aliases)
    assert [tuple(r) for r in lines.collect()] == [("1", True, ["16"], ["M1"])]
    assert _plan(lines).count("REF\\*6R") == 1


def test_review_of_unsent_claims_reads_only_codes_from_remittances(spark, small):
    aliases = spark.createDataFrame([("X16", "16")], "code string, maps_to string")
    lines = profiles.coded_lines(profiles.claim_codes(remit_tables.claim_rows(_made_up_files(spark))), aliases)
    assert [tuple(r) for r in lines.collect()] == [("1", True, ["16"], ["M1"])]
    assert "6R" not in _plan(remit_jobs.review_unsubmitted_claims(spark, small))


def test_service_lines_build_only_the_segments_they_read(spark):
    lines = remit_tables.service_lines(remit_tables.claim_rows(_made_up_files(spark)))
    assert [(r.line_seq, r.modifiers, r.service_date) for r in lines.collect()] == [(0, ["25"], "20240101")]
    assert not _cuts_into_all_segments(lines)


def test_claims_of_badly_ordered_files_keep_their_number_and_transaction(spark):
    """A made-up file: a claim before the first header, a PLB inside a header and one between two claims."""
    text = "CLP*A~ST*835*1~PLB*1~N1*PR*First~CLP*B~PLB*1~DTM*232*1~CLP*C~SE*1~CLP*D~ST*835*2~SE*2~ST*835*3~N1*PR*Third~CLP*E~GE*1~"
    files = _made_up_files(spark).withColumn("text", F.lit(text))
    claims = remit_tables.claim_rows(files).select("claim_seq", "txn_seq", "txn_payer_name", "claim_text").collect()
    assert sorted(map(tuple, claims)) == [
        (0, None, None, "CLP*A"), (1, 0, "First", "CLP*B"), (2, 0, "First", "CLP*C"), (3, 0, "First", "CLP*D"), (4, 2, "Third", "CLP*E~GE*1~"),
    ]


def test_a_filter_on_envelope_checks_does_not_repeat_them(spark):
    audited = remit_tables.audit_envelopes(_made_up_files(spark)).where("NOT complete")
    assert [r.n_st for r in audited.collect()] == [1]
    assert _plan(audited).count("se_count_ok, ") <= 2


def test_export_reads_each_table_once(spark):
    files = _made_up_files(spark)
    claims = remit_tables.claim_rows(files)
    exported = export_transactions(
        remit_tables.remittances(files), remit_tables.claim_payments(claims), remit_tables.service_lines(claims),
        remit_tables.claim_adjustments(claims), remit_tables.line_remarks(claims), remit_tables.provider_balance_adjustments(files),
    )
    assert _plan(exported).count("Range (") == 6
    assert "~SVC*HC:1:25*10.00*0.00~DTM*472*20240101~CAS*CO*16*10.00~LQ*HE*M1~SE*" in exported.first().text


def test_round_trip_report_counts_repeats_and_reads_each_table_once(spark):
    def tables(*values):
        rows = spark.range(len(values)).select(F.get(F.array(*map(F.lit, values)), F.col("id").cast("int")).alias("v"))
        return dict.fromkeys(["claim_payments", "service_lines", "claim_adjustments"], rows)

    report = round_trip_report(tables("a", "a", "a", "b", None), tables("a", "", "c", "c"))
    assert {tuple(r)[1:] for r in report.collect()} == {(3, 2, 2)}
    assert _plan(report).count("Range (") == 6
