"""Approximate aggregates stay inside their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from remitflow.plans import claims_reports, remit_jobs


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_patients_within_bound(spark, medium):
    approx = {r.payer_id: r for r in remit_jobs.approx_distinct_patients_by_payer(spark, medium).collect()}
    claims = remit_jobs.claim_payments(spark, medium).alias("c").join(
        remit_jobs.remittances(spark, medium).alias("r"), ["file_id", "txn_seq"]
    )
    exact = claims.groupBy("r.payer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("c.member_id").alias("d")
    ).collect()
    assert len(exact) == len(approx)
    for row in exact:
        got = approx[row.payer_id]
        assert got.n_claims == row.n
        if row.d < 100:
            assert got.approx_patients == row.d
        else:
            assert abs(got.approx_patients - row.d) <= 0.05 * row.d


def test_balance_quantiles_are_near_ranks(spark, medium):
    approx = {r.Payer_ID: r for r in claims_reports.approx_balance_quantiles_by_payer(spark, medium).collect()}
    store = spark.read.parquet(os.path.join(medium, "claim_store.parquet")).where("balance_amount IS NOT NULL")
    by_payer = {}
    for r in store.select("payer_id", F.col("balance_amount").cast("double").alias("b")).collect():
        by_payer.setdefault(r.payer_id, []).append(r.b)
    assert set(by_payer) == set(approx)
    for payer, values in by_payer.items():
        values.sort()
        n = len(values)
        got = approx[payer]
        assert got.n_claims == n
        for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (payer, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (payer, q)
