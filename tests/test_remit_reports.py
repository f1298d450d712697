"""Reports over remittance files against SQL over independently parsed tables.

The plain Python reader in ``bruteforce_remit`` produces the remittance
tables; they are loaded into DuckDB next to the lookups and each report is
restated there as SQL. The Spark job must give the same rows.
"""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from remitflow.operators.accounting import BALANCED_ADJUSTMENTS_SQL as RECONCILE
from remitflow.plans import remit_jobs
from tests import bruteforce_remit as bf
from tests.compare import TABLES as LOOKUPS
from tests.compare import assert_same

S, I, B, D = pa.string(), pa.int32(), pa.int64(), pa.decimal128(14, 2)
U = pa.decimal128(10, 2)

SCHEMAS = {
    "remittances": [
        ("file_id", B), ("txn_seq", I), ("isa_control", S), ("gs_control", S), ("st_control", S),
        ("paid_total", D), ("payment_method", S), ("payment_date", S), ("trace_number", S),
        ("production_date", S), ("payer_name", S), ("payer_id", S), ("payee_name", S), ("payee_npi", S),
        ("payee_tax_id", S),
    ],
    "claim_payments": [
        ("file_id", B), ("txn_seq", I), ("claim_seq", I), ("claim_id", S), ("status", S), ("billed", D),
        ("paid", D), ("patient_share", D), ("plan_code", S), ("payer_claim_ref", S), ("patient_last", S),
        ("patient_first", S), ("member_id", S), ("provider_npi", S), ("service_from", S), ("service_to", S),
    ],
    "service_lines": [
        ("file_id", B), ("claim_seq", I), ("line_seq", I), ("qualifier", S), ("procedure_code", S),
        ("modifiers", pa.list_(S)), ("billed", D), ("paid", D), ("units", U), ("service_date", S),
        ("line_ref", S), ("allowed", D),
    ],
    "claim_adjustments": [
        ("file_id", B), ("claim_seq", I), ("cas_seq", I), ("triplet", I), ("level", S), ("line_seq", I),
        ("group_code", S), ("reason_code", S), ("amount", D), ("quantity", U),
    ],
    "line_remarks": [("file_id", B), ("claim_seq", I), ("lq_seq", I), ("line_seq", I), ("remark_code", S)],
    "plb": [
        ("file_id", B), ("txn_seq", I), ("plb_seq", I), ("pair_seq", I), ("provider_id", S),
        ("period_end", S), ("reason", S), ("reference", S), ("amount", D),
    ],
}

BUILDERS = {
    "remittances": bf.remittances,
    "claim_payments": bf.claim_payments,
    "service_lines": bf.service_lines,
    "claim_adjustments": bf.claim_adjustments,
    "line_remarks": bf.line_remarks,
    "plb": bf.provider_balance_adjustments,
}


def arrow(rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.table({n: pa.array([list(v) if isinstance(v, tuple) else v for v in c], type=t)
                     for (n, t), c in zip(schema, cols)})


_CONS = {}


def con_for(folder):
    """DuckDB with the lookups as views and the plain reader's tables loaded."""
    if folder in _CONS:
        return _CONS[folder]
    con = duckdb.connect()
    for t in LOOKUPS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    files = pq.read_table(os.path.join(folder, "remit_files.parquet")).to_pylist()
    for name, build in BUILDERS.items():
        con.register(f"{name}_arrow", arrow(build(files), SCHEMAS[name]))
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_arrow")
    inv = [(f["file_id"], f["path"], bf.practice_of(f["path"]), f["load_run"], f["modified_at"])
           for f in files if bf.accepted(f["path"])]
    con.register("inv_arrow", pa.table({
        "file_id": pa.array([r[0] for r in inv], B), "path": pa.array([r[1] for r in inv], S),
        "practice_type": pa.array([r[2] for r in inv], S), "load_run": pa.array([r[3] for r in inv], I),
        "modified_at": pa.array([r[4] for r in inv], pa.timestamp("us")),
    }))
    con.execute("CREATE TABLE inventory AS SELECT * FROM inv_arrow")
    recs = [r for r in bf.claim_records(files) if r["balance_ok"]]
    con.register("ver_arrow", pa.table({
        "Claim_ID": pa.array([r["Claim_ID"] for r in recs], S), "file_id": pa.array([r["file_id"] for r in recs], B),
        "claim_seq": pa.array([r["claim_seq"] for r in recs], I), "load_run": pa.array([r["load_run"] for r in recs], I),
        "modified_at": pa.array([r["modified_at"] for r in recs], pa.timestamp("us")),
        "path": pa.array([r["path"] for r in recs], S),
        "Balance_Amount": pa.array([r["Balance_Amount"] for r in recs], D),
        "Status": pa.array([r["Status"] for r in recs], S), "CARC_Code": pa.array([r["CARC_Code"] for r in recs], S),
        "Payer_ID": pa.array([r["Payer_ID"] for r in recs], S), "CPT_Code": pa.array([r["CPT_Code"] for r in recs], S),
    }))
    con.execute("CREATE TABLE versions AS SELECT * FROM ver_arrow")
    _CONS[folder] = con
    return con


DENIED_LINES = """
dl_adj AS (SELECT * FROM claim_adjustments WHERE level = 'line'
           AND (group_code IS NULL OR NOT ((group_code = 'PR' AND reason_code IN ('1','2','3')) OR (group_code = 'CO' AND reason_code = '45')))),
dl_top AS (SELECT file_id, claim_seq, line_seq,
                  arg_min(reason_code, (CASE WHEN amount IS NULL THEN 1 ELSE 0 END, -amount, cas_seq, triplet)) AS reason_code,
                  CAST(sum(coalesce(amount, 0)) AS DECIMAL(14,2)) AS denied_amount
           FROM dl_adj GROUP BY ALL),
denied_lines AS (SELECT l.file_id, l.claim_seq, l.line_seq, c.claim_id, l.procedure_code, len(l.modifiers) > 0 AS has_modifier,
                        l.billed, l.paid, t.reason_code, t.denied_amount, k.carc_description, k.denial_type,
                        p.recovery_potential, p.denial_risk_level
                 FROM service_lines l JOIN dl_top t USING (file_id, claim_seq, line_seq)
                 JOIN claim_payments c USING (file_id, claim_seq)
                 LEFT JOIN carc_codes k ON k.carc_code = t.reason_code
                 LEFT JOIN cpt_profiles p ON p.cpt_code = l.procedure_code)
"""

ROUTE = f"""
WITH {RECONCILE},
prim AS (SELECT file_id, claim_seq,
                arg_min(reason_code, (CASE WHEN amount IS NULL THEN 1 ELSE 0 END, -amount, cas_seq, triplet)) AS primary_reason,
                bool_or(reason_code = '185') AS r185, bool_or(reason_code IN ('16', '97')) AS r16,
                bool_or(group_code = 'OA' AND reason_code = '18') AS dup,
                CAST(sum(coalesce(amount, 0)) AS DECIMAL(14,2)) AS recoverable_amount
         FROM recoverable GROUP BY ALL),
mrem AS (SELECT file_id, claim_seq, bool_or(starts_with(remark_code, 'M')) AS m FROM line_remarks GROUP BY ALL),
routed AS (
  SELECT p.file_id, p.claim_seq, c.claim_id, p.primary_reason,
         CASE WHEN r185 THEN 'Credentialing/Enrollment' WHEN r16 AND coalesce(m.m, false) THEN 'Coding Review'
              WHEN dup THEN 'Duplicate Review' WHEN k.route_to_department IS NOT NULL THEN k.route_to_department
              ELSE 'Unrouted' END AS department,
         CASE WHEN r185 THEN '185' WHEN r16 AND coalesce(m.m, false) THEN 'coding_remark' WHEN dup THEN 'duplicate'
              WHEN k.route_to_department IS NOT NULL THEN 'master' ELSE 'none' END AS rule,
         p.recoverable_amount
  FROM prim p JOIN claim_payments c USING (file_id, claim_seq)
  LEFT JOIN mrem m USING (file_id, claim_seq) LEFT JOIN carc_codes k ON k.carc_code = p.primary_reason)
"""

SQL = {
    "reconcile_claims": f"WITH {RECONCILE} SELECT * FROM rec",
    "payment_waterfall": f"""
WITH {RECONCILE},
s AS (SELECT file_id, claim_seq,
             sum(CASE WHEN group_code = 'PR' THEN coalesce(amount, 0) ELSE 0 END) AS patient,
             sum(CASE WHEN group_code = 'CO' THEN coalesce(amount, 0) ELSE 0 END) AS contractual,
             sum(CASE WHEN group_code = 'PI' THEN coalesce(amount, 0) ELSE 0 END) AS payer_initiated,
             sum(CASE WHEN group_code IN ('PR', 'CO', 'PI') THEN 0 ELSE coalesce(amount, 0) END) AS other
      FROM chosen GROUP BY ALL),
al AS (SELECT file_id, claim_seq, sum(allowed) AS allowed FROM service_lines GROUP BY ALL),
w AS (SELECT r.file_id, r.claim_seq, r.claim_id, r.billed, r.paid,
             CAST(coalesce(s.patient, 0) AS DECIMAL(14,2)) AS patient,
             CAST(coalesce(s.contractual, 0) AS DECIMAL(14,2)) AS contractual,
             CAST(coalesce(s.payer_initiated, 0) AS DECIMAL(14,2)) AS payer_initiated,
             CAST(coalesce(s.other, 0) AS DECIMAL(14,2)) AS other, CAST(al.allowed AS DECIMAL(14,2)) AS allowed
      FROM rec r LEFT JOIN s USING (file_id, claim_seq) LEFT JOIN al USING (file_id, claim_seq))
SELECT file_id, claim_seq, claim_id, billed, paid, patient, contractual, payer_initiated, other,
       CAST(billed - paid - patient - contractual - payer_initiated - other AS DECIMAL(14,2)) AS unexplained,
       allowed, CASE WHEN allowed IS NULL THEN NULL ELSE allowed = paid + patient END AS allowed_ok
FROM w""",
    "recoverable_adjustments": f"WITH {RECONCILE} SELECT * FROM recoverable",
    "route_denials": f"{ROUTE} SELECT * FROM routed",
    "department_workload": f"""{ROUTE}
SELECT department, count(*) AS n_claims, count(DISTINCT r.file_id) AS n_files,
       CAST(sum(recoverable_amount) AS DECIMAL(14,2)) AS recoverable_amount,
       CAST(sum(coalesce(c.billed, 0)) AS DECIMAL(14,2)) AS billed
FROM routed r JOIN claim_payments c USING (file_id, claim_seq) GROUP BY department""",
    "denied_line_detail": f"WITH {DENIED_LINES} SELECT * FROM denied_lines",
    "modifier_denial_rates": f"""WITH {DENIED_LINES}
SELECT l.procedure_code, len(l.modifiers) > 0 AS has_modifier, count(*) AS n_lines, count(d.file_id) AS n_denied,
       count(d.file_id) / count(*) AS denial_rate, CAST(coalesce(sum(d.denied_amount), 0) AS DECIMAL(14,2)) AS denied_amount
FROM service_lines l LEFT JOIN denied_lines d USING (file_id, claim_seq, line_seq) GROUP BY ALL""",
    "enrich_remarks": """
SELECT r.file_id, r.claim_seq, r.lq_seq, r.remark_code, k.rarc_code IS NOT NULL AS in_lookup, k.rarc_type,
       k.action_required,
       CASE WHEN k.rarc_code IS NULL OR k.common_carc_pairing IS NULL THEN NULL
            ELSE coalesce((SELECT bool_or(list_contains(list_transform(string_split(k.common_carc_pairing, ','), lambda x: trim(x)), a.reason_code))
                           FROM claim_adjustments a
                           WHERE a.file_id = r.file_id AND a.claim_seq = r.claim_seq
                             AND a.line_seq IS NOT DISTINCT FROM r.line_seq), false) END AS usual_pairing
FROM line_remarks r LEFT JOIN rarc_codes k ON k.rarc_code = r.remark_code""",
    "appeal_outcomes": """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY Claim_ID ORDER BY load_run, modified_at, path, claim_seq) AS k,
                  count(*) OVER (PARTITION BY Claim_ID) AS n FROM versions),
fl AS (SELECT f.Payer_ID, f.CARC_Code, f.n, l.Status AS last_status, l.Balance_Amount AS last_balance
       FROM v f JOIN v l ON f.Claim_ID = l.Claim_ID AND f.k = 1 AND l.k = l.n WHERE f.Status = '4')
SELECT Payer_ID, CARC_Code, count(*) AS n_denied, count(*) FILTER (WHERE n > 1) AS n_resubmitted,
       count(*) FILTER (WHERE last_status IN ('1', '2', '3')) AS n_recovered,
       CAST(coalesce(sum(last_balance) FILTER (WHERE last_status IN ('1', '2', '3')), 0) AS DECIMAL(14,2)) AS recovered_balance,
       count(*) FILTER (WHERE last_status IN ('1', '2', '3')) / count(*) AS recovery_rate
FROM fl GROUP BY ALL""",
    "remark_pairing_gaps": """
WITH judged AS (
  SELECT r.remark_code, t.payer_id,
         (SELECT coalesce(bool_or(list_contains(list_transform(string_split(k.common_carc_pairing, ','), lambda x: trim(x)),
                                                a.reason_code)), false)
          FROM claim_adjustments a
          WHERE a.file_id = r.file_id AND a.claim_seq = r.claim_seq AND a.line_seq IS NOT DISTINCT FROM r.line_seq) AS paired
  FROM line_remarks r JOIN rarc_codes k ON k.rarc_code = r.remark_code
  JOIN claim_payments c USING (file_id, claim_seq) JOIN remittances t ON t.file_id = c.file_id AND t.txn_seq = c.txn_seq
  WHERE k.common_carc_pairing IS NOT NULL)
SELECT payer_id, remark_code, count(*) AS n_remarks, count(*) FILTER (WHERE NOT paired) AS n_unpaired,
       count(*) FILTER (WHERE NOT paired) / count(*) AS unpaired_share
FROM judged GROUP BY ALL""",
    "reconcile_payments": """
WITH cp AS (SELECT file_id, txn_seq, sum(coalesce(paid, 0)) AS claim_paid FROM claim_payments GROUP BY ALL),
pl AS (SELECT file_id, txn_seq, sum(coalesce(amount, 0)) AS plb_total FROM plb GROUP BY ALL),
x AS (SELECT r.file_id, r.txn_seq, r.paid_total, CAST(coalesce(cp.claim_paid, 0) AS DECIMAL(14,2)) AS claim_paid,
             CAST(coalesce(pl.plb_total, 0) AS DECIMAL(14,2)) AS plb_total
      FROM remittances r LEFT JOIN cp USING (file_id, txn_seq) LEFT JOIN pl USING (file_id, txn_seq))
SELECT file_id, txn_seq, paid_total, claim_paid, plb_total, paid_total = claim_paid AS ok_without_plb,
       paid_total = claim_paid - plb_total AS ok_with_plb,
       CAST(paid_total - (claim_paid - plb_total) AS DECIMAL(14,2)) AS difference
FROM x""",
    "payer_scorecard": """
SELECT r.payer_id, coalesce(list(DISTINCT r.payer_name ORDER BY r.payer_name) FILTER (WHERE r.payer_name IS NOT NULL), []) AS payer_names,
       count(*) AS n_claims, count(*) FILTER (WHERE c.status = '4') AS n_denied,
       count(*) FILTER (WHERE c.status = '4') / count(*) AS denial_rate,
       CAST(sum(c.billed) AS DECIMAL(14,2)) AS billed, CAST(sum(c.paid) AS DECIMAL(14,2)) AS paid,
       CASE WHEN sum(c.billed) = 0 THEN NULL ELSE CAST(sum(c.paid) AS DOUBLE) / CAST(sum(c.billed) AS DOUBLE) END AS paid_ratio
FROM claim_payments c JOIN remittances r USING (file_id, txn_seq) GROUP BY r.payer_id""",
    "practice_scorecard": """
WITH c AS (SELECT i.practice_type, c.* FROM claim_payments c JOIN inventory i USING (file_id)),
p AS (SELECT i.practice_type, sum(coalesce(amount, 0)) AS plb_total FROM plb JOIN inventory i USING (file_id) GROUP BY ALL)
SELECT c.practice_type, count(DISTINCT file_id) AS n_files, count(*) AS n_claims,
       count(*) FILTER (WHERE status = '4') AS n_denied, count(*) FILTER (WHERE status = '4') / count(*) AS denial_rate,
       CAST(sum(billed) AS DECIMAL(14,2)) AS billed, CAST(sum(paid) AS DECIMAL(14,2)) AS paid,
       CAST(coalesce(any_value(p.plb_total), 0) AS DECIMAL(14,2)) AS plb_total
FROM c LEFT JOIN p USING (practice_type) GROUP BY c.practice_type""",
    "provider_adjustment_summary": """
SELECT provider_id, period_end, reason, count(*) AS n_adjustments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) AS total_amount, count(DISTINCT file_id) AS n_files
FROM plb GROUP BY ALL""",
    "claim_version_history": """
SELECT Claim_ID, file_id, claim_seq, load_run, path,
       CAST(row_number() OVER w AS INT) AS version_no, CAST(count(*) OVER (PARTITION BY Claim_ID) AS INT) AS n_versions,
       row_number() OVER w = count(*) OVER (PARTITION BY Claim_ID) AS is_winner, Balance_Amount, Status, CARC_Code
FROM versions WINDOW w AS (PARTITION BY Claim_ID ORDER BY load_run, modified_at, path, claim_seq)""",
    "resubmission_changes": """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY Claim_ID ORDER BY load_run, modified_at, path, claim_seq) AS k,
                  count(*) OVER (PARTITION BY Claim_ID) AS n FROM versions)
SELECT f.Claim_ID, CAST(f.n AS INT) AS n_versions, f.Balance_Amount AS first_balance, l.Balance_Amount AS last_balance,
       CAST(l.Balance_Amount - f.Balance_Amount AS DECIMAL(14,2)) AS balance_change, f.Status AS first_status,
       l.Status AS last_status, f.CARC_Code AS first_carc, l.CARC_Code AS last_carc,
       f.Status <> l.Status AS status_changed, f.CARC_Code <> l.CARC_Code AS reason_changed
FROM v f JOIN v l ON f.Claim_ID = l.Claim_ID AND f.k = 1 AND l.k = l.n WHERE f.n >= 2""",
    "late_remittances": """
WITH d AS (SELECT i.file_id, i.path, r.production_date, i.modified_at, i.load_run,
                  try_strptime(r.production_date, '%Y%m%d') AS pd
           FROM remittances r JOIN inventory i USING (file_id)
           WHERE r.txn_seq = 0 AND regexp_full_match(r.production_date, '[0-9]{8}'))
SELECT file_id, path, production_date, modified_at, load_run,
       CAST(floor(epoch(modified_at - pd) / 86400) AS INT) AS days_late
FROM d WHERE pd IS NOT NULL AND floor(epoch(modified_at - pd) / 86400) > 30""",
    "payer_identity_check": """
WITH g AS (SELECT payer_name, payer_id, count(*) AS n_transactions FROM remittances GROUP BY ALL)
SELECT g.payer_name, g.payer_id, g.n_transactions, d.payer_name AS directory_name,
       coalesce(g.payer_name = d.payer_name, false) AS name_matches,
       coalesce(lower(trim(g.payer_name)) = lower(trim(d.payer_name)), false) AS name_matches_ignoring_case
FROM g LEFT JOIN payer_directory d ON d.payer_id = g.payer_id""",
    "line_catalog_enrichment": """
SELECT l.file_id, l.claim_seq, l.line_seq, i.practice_type AS practice, p.display_name, p.taxonomy, r.payer_id,
       d.payer_key, d.plan_type, l.procedure_code, f.price AS list_price
FROM service_lines l JOIN inventory i USING (file_id) JOIN claim_payments c USING (file_id, claim_seq)
LEFT JOIN remittances r ON r.file_id = c.file_id AND r.txn_seq = c.txn_seq
LEFT JOIN practices p ON p.practice = i.practice_type LEFT JOIN payer_directory d ON d.payer_id = r.payer_id
LEFT JOIN (SELECT DISTINCT practice, code, price FROM fee_schedule) f ON f.practice = i.practice_type AND f.code = l.procedure_code""",
    "charge_vs_list_price": """
WITH e AS (SELECT l.file_id, l.claim_seq, l.line_seq, l.procedure_code, l.billed, l.units, f.price AS list_price
           FROM service_lines l JOIN inventory i USING (file_id)
           JOIN (SELECT DISTINCT practice, code, price FROM fee_schedule) f ON f.practice = i.practice_type AND f.code = l.procedure_code
           WHERE l.billed IS NOT NULL AND l.units IS NOT NULL)
SELECT file_id, claim_seq, line_seq, procedure_code, billed, units, list_price,
       CASE WHEN abs(billed) = list_price * units THEN 'per_unit' WHEN abs(billed) = list_price THEN 'per_line'
            ELSE 'off_schedule' END AS charge_basis,
       CAST(abs(billed) - list_price * units AS DECIMAL(24,4)) AS difference
FROM e""",
    "reason_code_frequency": """
WITH a AS (SELECT a.*, coalesce(r.maps_to, a.reason_code) AS standard_code
           FROM claim_adjustments a LEFT JOIN reason_aliases r ON r.code = a.reason_code)
SELECT group_code, reason_code, any_value(standard_code) AS standard_code, count(*) AS n_adjustments,
       count(DISTINCT (file_id, claim_seq)) AS n_claims, CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) AS amount,
       any_value(standard_code) IN (SELECT carc_code FROM carc_codes) AS in_master
FROM a GROUP BY group_code, reason_code""",
    "claim_status_mix_by_payer": """
SELECT r.payer_id, CASE WHEN regexp_full_match(r.production_date, '[0-9]{8}')
                        THEN substr(r.production_date, 1, 4) || '-' || substr(r.production_date, 5, 2)
                        ELSE 'unknown' END AS month,
       c.status, count(*) AS n_claims, CAST(coalesce(sum(c.billed), 0) AS DECIMAL(14,2)) AS billed,
       CAST(coalesce(sum(c.paid), 0) AS DECIMAL(14,2)) AS paid
FROM claim_payments c JOIN remittances r USING (file_id, txn_seq) GROUP BY ALL""",
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(remit_jobs, name)(spark, folder), con_for(folder), SQL[name])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_analysis_run_is_the_detail_report_over_merged_claims(spark, request, which):
    """The end-to-end run's report equals the detail SQL over the plainly merged store."""
    from remitflow.operators.scoring import DENIAL_DETAIL_SQL
    from remitflow.plans import pipeline

    folder = request.getfixturevalue(which)
    merged = {}
    for r in pq.read_table(os.path.join(folder, "claim_store.parquet")).to_pylist():
        merged[r["claim_id"]] = [r[k.lower()] for k in bf.CLAIM_KEYS]
    files = pq.read_table(os.path.join(folder, "remit_files.parquet")).to_pylist()
    for cid, v in bf.load_claims(files).items():
        merged[cid] = [v[k] for k in bf.CLAIM_KEYS]
    schema = [(k.lower(), D if k == "Balance_Amount" else S) for k in bf.CLAIM_KEYS]
    con = duckdb.connect()
    for t in LOOKUPS:
        if t != "claim_store":
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.register("merged_arrow", arrow([tuple(v) for v in merged.values()], schema))
    con.execute("CREATE TABLE claim_store AS SELECT * FROM merged_arrow")
    assert_same(pipeline.run_denial_analysis(spark, folder), con, DENIAL_DETAIL_SQL)
