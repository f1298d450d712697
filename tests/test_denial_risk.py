"""Predicted denials against the answers that came later, which the model has not seen."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from remitflow.operators import denial_risk, ledger
from remitflow.plans import remit_jobs
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table
from tests.test_remit_reports import con_for

# The first answer to each submission as if it were the claim's only one.
OUTCOMES_SQL = f"""{ledger.DATED_POSTINGS_SQL}
SELECT s.submission_id, s.submitted_at < DATE '2025-01-01' AND CAST(d.produced AS DATE) < DATE '2025-01-01' AS taught, s.submitted_at >= DATE '2025-01-01' AS asked,
       s.diagnoses[1] AS diagnosis, coalesce(d.status, '') = '4' AS denied
FROM sent s JOIN dated d USING (claim_id) WHERE CAST(d.produced AS DATE) >= CAST(s.submitted_at AS DATE) AND d.status IS DISTINCT FROM '22'
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY CAST(d.produced AS DATE), d.file_id, d.claim_seq) = 1"""


def ordered_pairs(scored):
    """Share of pairs of a denied and another claim in which the denied one scores higher; ties count half."""
    below, wins, other = 0, 0.0, defaultdict(lambda: [0, 0])
    for score, denied in scored:
        other[score][denied] += 1
    for score in sorted(other):
        passed, denied = other[score]
        wins += denied * (below + passed / 2)
        below += passed
    return wins / (below * sum(d for _, d in other.values()))


@pytest.fixture(scope="module")
def claims(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    posted = ledger.postings(remit_jobs.remit_files(spark, folder)).drop("lines")
    return folder, read_table(spark, folder, "claim_submissions"), materialize(posted, "postings")


def test_orders_later_claims_better_than_their_diagnosis_does(claims):
    folder, submissions, posted = claims
    chances = {r.submission_id: r.denial_probability for r in denial_risk.predict_denials(submissions, posted).collect()}
    wanted = submissions.where("submitted_at IS NULL OR submitted_at >= '2025-01-01'").select("submission_id").collect()
    assert sorted(chances) == sorted(r.submission_id for r in wanted) and all(0 <= c <= 1 for c in chances.values())
    outcomes = con_for(folder).execute(OUTCOMES_SQL).fetchall()
    shares = defaultdict(list)
    for _, taught, _, diagnosis, denied in outcomes:
        if taught:
            shares[diagnosis].append(denied)
    later = [(s, d, denied) for s, _, asked, d, denied in outcomes if asked]
    assert len(later) > 1000
    plain = ordered_pairs((sum(shares[d]) / max(len(shares[d]), 1), denied) for _, d, denied in later)
    assert ordered_pairs((chances[s], denied) for s, _, denied in later) > plain + 0.03
    assert sum(chances[s] - denied for s, _, denied in later) / len(later) == pytest.approx(0, abs=0.05)


def test_later_remittances_change_nothing(claims):
    _, submissions, posted = claims
    early = posted.where("txn_production_date < '20250101'")
    with_all, with_early = (dict(denial_risk.predict_denials(submissions, p).select("submission_id", "denial_probability").collect()) for p in (posted, early))
    assert with_all == pytest.approx(with_early, abs=2e-6)


def test_nothing_to_learn_from(claims):
    _, submissions, posted = claims
    for taught in (posted.where("false"), posted.where("status = '4'")):
        got = denial_risk.predict_denials(submissions, taught)
        assert got.where("denial_probability IS NULL").count() == got.count() > 0
    assert denial_risk.predict_denials(submissions.where("false"), posted).count() == 0


def test_service_billed_first_by_another_claim(spark):
    """Made-up claims: 2 and 5 repeat what claim A billed; 3 is A sent again; 4 has no member."""
    line = "array(named_struct('procedure_code', '99213', 'modifiers', array({}), 'units', 1, 'charge', 1.00, 'service_date', DATE'2024-01-01'))"
    rows = [(1, "A", "2024-01-02", "m", "'25','GT'"), (2, "B", "2024-01-03", "m", "'GT','25','GT'"), (3, "A", "2024-01-04", "m", "'25','GT'"),
            (4, "C", "2024-01-05", None, "'25','GT'"), (5, "D", None, "m", "'25','GT'"), (6, "E", None, "m", "'25'")]
    parts = [spark.range(1).select(
        F.lit(i).alias("submission_id"), F.lit(c).alias("claim_id"), F.lit("p").alias("practice"), F.lit(at).cast("timestamp_ntz").alias("submitted_at"),
        F.lit(m).cast("string").alias("member_id"), F.expr(line.format(mods)).alias("lines")) for i, c, at, m, mods in rows]
    table = parts[0]
    for p in parts[1:]:
        table = table.union(p)
    assert sorted(r.submission_id for r in denial_risk.billed_before(table).collect()) == [2, 5]
