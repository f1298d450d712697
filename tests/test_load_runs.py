"""Loading run by run: the report of changes, snapshots in any order, and what a run writes."""

import csv
import glob
import io
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitflow.operators import load_runs, loader
from remitflow.plans import pipeline, remit_jobs
from remitflow.sources.reports import write_csv_report
from remitflow.sources.tables import read_claim_store
from tests import bruteforce_remit as bf


def run_by_run(folder):
    """Every run's records merged into a plain dict of claims, one run after another."""
    store = {}
    for row in pq.read_table(os.path.join(folder, "claim_store.parquet")).to_pylist():
        row = {k.lower(): v for k, v in row.items()}
        store[row["claim_id"]] = tuple(row.get(k.lower()) for k in bf.CLAIM_KEYS)
    files = pq.read_table(os.path.join(folder, "remit_files.parquet")).to_pylist()
    for run in sorted({f["load_run"] for f in files if bf.accepted(f["path"])}):
        own = [f for f in files if f["load_run"] == run and bf.accepted(f["path"])]
        records = bf.claim_records(own)
        new = {i: tuple(row[k] for k in bf.CLAIM_KEYS) for i, row in bf.load_claims(own).items()}
        replaced = [i for i in new if i in store]
        changed = sum(store[i] != new[i] for i in replaced)
        store |= new
        denied = [c[6] or Decimal(0) for c in store.values() if c[7] in ("4", "Denied")]
        yield (run, len(own), len(records), sum(not r["balance_ok"] for r in records), len(new) - len(replaced), len(replaced), changed,
               len(store), len(denied), sum(denied, Decimal(0)))


def test_report_equals_merging_run_by_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = sorted(tuple(r) for r in pipeline.replay_load_runs(spark, folder).collect())
    assert got == list(run_by_run(folder)) and len(got) > 10


def test_replay_writes_claims_log_rejects_rules_and_lookups(spark, small, tmp_path):
    with pytest.warns(UserWarning, match="no such landing folder"):
        paths = pipeline.replay_load_runs_job(spark, small, str(tmp_path / "out"), [str(tmp_path / "gone")])
    merged = remit_jobs.merge_claim_store(spark, small).drop("from_files")
    claims = spark.read.parquet(paths["claims"]).select(*merged.columns)
    assert sorted(claims.collect(), key=str) == sorted(merged.collect(), key=str)
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == remit_jobs.rejected_claims(spark, small).count() and "load_run" in rejects.columns
    assert spark.read.parquet(paths["versions"]).select("load_run").distinct().count() > 1
    assert spark.read.parquet(paths["rules"]).count() == claims.where("Payer_ID != ''").select("Payer_ID").distinct().count()
    assert spark.read.parquet(str(tmp_path / "out" / "lookups" / "rarc_codes.parquet")).count() > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshots_do_not_depend_on_how_files_are_split(spark, request, which):
    folder = request.getfixturevalue(which)
    records = loader.claim_records(remit_jobs.remit_files(spark, folder)).cache()
    want = sorted(map(str, pipeline.compact_claim_log(spark, folder).collect()))
    snapshot = load_runs.first_snapshot(read_claim_store(spark, folder))
    for part in (2, 0, 1, 2):  # in no particular order, and one of them again
        snapshot = load_runs.fold_versions(snapshot, records.where(F.pmod(F.xxhash64("file_id"), F.lit(3)) == part))
    assert sorted(map(str, snapshot.drop("file_id").collect())) == want
    merged = remit_jobs.merge_claim_store(spark, folder)
    compact = pipeline.compact_claim_log(spark, folder)
    assert sorted(map(str, compact.select(*merged.columns[:-1], F.col("load_run").isNotNull().alias("from_files")).collect())) == sorted(map(str, merged.collect()))


def test_bad_lookup_stops_a_run_before_it_writes(spark, small, tmp_path):
    """A made-up copy of the lookups in which one reason code stands twice."""
    for name in ("carc_codes", "rarc_codes", "cpt_profiles", "claim_store", "remit_files"):
        table = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        (table.unionAll(table.limit(1)) if name == "carc_codes" else table).write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    for job in (pipeline.run_denial_analysis_job, pipeline.replay_load_runs_job):
        with pytest.raises(pipeline.LookupViolation):
            job(spark, str(tmp_path / "tables"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_of_many_parts_reads_back_whole(spark, tmp_path):
    """Made-up rows with commas, quotes, blanks and nulls."""
    rows = [(i, f' "{i}", a b ' if i % 3 else "", None if i % 5 else 1.25 * i, Decimal(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, text string, share double, money decimal(12,4)").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_csv_report(df, str(tmp_path / "report.csv"), [("id", True)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{path}/part-*"))
    assert len(parts) > 1
    plain = []
    for part in parts:
        raw = open(part, "rb").read()
        assert raw.startswith("﻿id,text,share,money\r\n".encode())
        plain += list(csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline="")))[1:]
    assert plain == [[str(i), t, "" if s is None else f"{s:.2f}", f"{m:.2f}"] for i, t, s, m in reversed(rows)]
    back = spark.read.csv(path, header=True, escape='"', multiLine=True)
    assert back.columns == df.columns and sorted(int(r.id) for r in back.collect()) == list(range(1000))
