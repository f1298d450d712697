"""Postings and what follows from them, against SQL and plain Python over independently parsed tables."""

import datetime
import os
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitflow.operators import ledger
from remitflow.plans import remit_jobs
from tests import bruteforce_remit as bf


def listing(spark, files):
    """Made-up remittances: each file is (file_id, load_run, day of arrival, claims and lines as segments)."""
    head = "ST*835*1~N1*PR*Payer~REF*2U*P1~N1*PE*Practice*XX*77~"
    rows = [
        (i, "/in", f"/in/practice/{i}.edi", datetime.datetime(2024, 1, day), run, 0, (head + text + "SE*9*1~").encode())
        for i, run, day, text in files
    ]
    return spark.createDataFrame(
        rows, "file_id long, root string, path string, modified_at timestamp_ntz, load_run int, length long, content binary"
    )


def test_reversals_repeats_and_claims_without_an_id(spark):
    files = [
        (1, 1, 1, "CLP*A*1*100*60~CAS*CO*45*30~CAS*PR*1*10~"),
        (2, 1, 2, "CLP*A*22*-100*-60~"),
        (3, 2, 3, "CLP*A*4*100*0~CAS*CO*16*100~CLP**1*5*5~"),
        (4, 3, 9, "CLP*A*4*100*0~CAS*CO*16*100~CLP**1*5*5~"),  # delivered again
        (5, 3, 4, "CLP*B*22*-7*-7~CLP*C*1*x*2~"),
    ]
    posted = ledger.postings(listing(spark, files))
    got = {r.claim_id: tuple(None if v is None else float(v) if i else v for i, v in enumerate(r[1:])) for r in
           ledger.net_recoverable_balances(posted).select("claim_id", "status", "n_postings", "charge", "paid", "excluded", "recoverable").collect()}
    assert got == {
        "A": ("4", 3, 100, 0, 0, 100), "": ("1", 1, 5, 5, 0, 0), "B": (None, 1, None, -7, None, None), "C": ("1", 1, None, 2, 0, None),
    }
    assert ledger.net_recoverable_balances(ledger.postings(listing(spark, []))).count() == 0


def test_usual_amount_is_the_lower_median_of_a_large_group(spark):
    """Made-up lines: one service has a third of all lines, one an even number; null units are alike."""
    lines = [("99213", 2, 10 + i % 7) for i in range(300)] + [("99214", "", a) for a in (4, 1, 2, 3)]
    files = [(i, 1, 1, f"CLP*C{i}*1*50*1~SVC*HC:{code}:25*50*1**{units}~AMT*B6*{allowed}~") for i, (code, units, allowed) in enumerate(lines)]
    rows = ledger.underpaid_lines(ledger.postings(listing(spark, files))).collect()
    want = {(i, a, n, u) for i, (code, _, a) in enumerate(lines) for n, u in [(300, 13) if code == "99213" else (4, 2)] if a < u}
    assert {(r.file_id, int(r.allowed), r.n_alike, int(r.usual_allowed)) for r in rows} == want
    assert all(r.shortfall == r.usual_allowed - r.allowed for r in rows)


def read_date(text):
    text = (text or "").strip()
    for pattern in (r"(\d{4})(\d\d)(\d\d)", r"(\d{4})-(\d\d)-(\d\d)(?:T\d\d:\d\d:\d\d)?", r"(\d{4})/(\d\d?)/(\d\d?)"):
        if found := re.fullmatch(pattern, text):
            try:
                return datetime.date(*map(int, found.groups()))
            except ValueError:
                return None
    return None


def test_turnaround_equals_plain_lists_of_days(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    files = pq.read_table(os.path.join(folder, "remit_files.parquet")).to_pylist()
    heads = {r[:2]: (r[11], read_date(r[9])) for r in bf.remittances(files)}
    groups = defaultdict(list)
    for claim in bf.claim_payments(files):
        payer, produced = heads.get(claim[:2], (None, None))
        served = read_date(claim[15] or claim[14])
        days = (produced - served).days if produced and served else None
        groups[payer, produced.strftime("%Y-%m") if produced else "unknown"].append((days, claim[4] == "4"))

    def mean(days):
        return statistics.fmean(days) if days else None

    want = {}
    for key, claims in groups.items():
        days = [d for d, _ in claims if d is not None]
        want[key] = (
            len(claims), len(days), mean(days), statistics.median(days) if days else None, max(days, default=None),
            mean([d for d, denied in claims if denied and d is not None]), mean([d for d, denied in claims if not denied and d is not None]),
        )
    got = {tuple(r[:2]): tuple(r[2:]) for r in remit_jobs.payer_turnaround(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
    assert sum(r[0] for r in got.values()) == remit_jobs.claim_payments(spark, folder).count()


def test_unreadable_dates_are_counted_but_not_timed(spark):
    files = [(1, 1, 1, "CLP*A*1*1*1~DTM*233*20240101~"), (2, 1, 1, "CLP*B*4*1*1~DTM*232*2024~")]
    dated = listing(spark, files).withColumn("content", F.expr("cast(replace(cast(content as string), 'CLP', 'DTM*405*20240111~CLP') as binary)"))
    rows = remit_jobs.ledger.payer_turnaround(remit_jobs.remit_tables.claim_rows(dated)).collect()
    assert [tuple(r) for r in rows] == [("P1", "2024-01", 2, 1, 10.0, 10.0, 10, None, 10.0)]
