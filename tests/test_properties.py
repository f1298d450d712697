"""Properties that hold whatever the data: ranking, loading order, totals, round trips."""

import glob
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from remitflow.operators import loader
from remitflow.operators.ranking import rank_rows, row_numbers_with_key, top_k_with_ties
from remitflow.plans import claims_reports, pipeline, remit_jobs
from remitflow.sources.tables import read_claim_store


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows with heavy ties, nulls and one key holding a third of them (made up for the test)."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", "", None])
        value = None if rnd.random() < 0.05 else Decimal(rnd.choice([0, 5, 10, 10, 10, 25, 99])) / 4
        rows.append((f"id{i:05d}", key, value))
    return spark.createDataFrame(rows, "id string, key string, value decimal(10,2)")


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
@pytest.mark.parametrize("keys", [(), ("key",)])
def test_balanced_ranking_equals_plain_window(spark, skewed, parts, keys):
    got = rank_rows(
        skewed, order=[("value", True)], tiebreak=[("id", False)], keys=keys,
        row_number="rn", rank="rk", dense_rank="dr", count="n", num_partitions=parts,
    )
    w = Window.partitionBy(*keys).orderBy(F.col("value").desc_nulls_last(), "id")
    t = Window.partitionBy(*keys).orderBy(F.col("value").desc_nulls_last())
    want = skewed.select(
        "id", F.row_number().over(w).alias("rn"), F.rank().over(t).alias("rk"),
        F.dense_rank().over(t).alias("dr"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    assert sorted(got.select("id", "rn", "rk", "dr", "n").collect()) == sorted(want.collect())


@pytest.mark.parametrize("k", [1, 40, 2900, 5000])
@pytest.mark.parametrize("descending", [True, False])
def test_top_k_keeps_ties_at_the_cut(spark, skewed, k, descending):
    got = top_k_with_ties(skewed.repartition(7), "value", k, rank="r", descending=descending)
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    want = skewed.select("id", F.rank().over(Window.orderBy(order)).alias("r")).where(F.col("r") <= k)
    assert sorted(got.select("id", "r").collect()) == sorted(want.collect())


@pytest.mark.parametrize("descending", [True, False])
def test_large_k_takes_the_balanced_ranking(spark, skewed, monkeypatch, descending):
    from remitflow.operators import ranking

    monkeypatch.setattr(ranking, "TOP_K_CANDIDATE_LIMIT", 10)
    got = top_k_with_ties(skewed, "value", 40, rank="r", descending=descending)
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    want = skewed.select("id", F.rank().over(Window.orderBy(order)).alias("r")).where(F.col("r") <= 40)
    assert sorted(got.select("id", "r").collect()) == sorted(want.collect())


def test_top_k_of_nothing_is_empty(spark, skewed):
    assert top_k_with_ties(skewed.where("false"), "value", 10).count() == 0


def test_loading_in_runs_equals_one_run(spark, small):
    records = loader.claim_records(remit_jobs.remit_files(spark, small)).cache()
    store = read_claim_store(spark, small)
    once = loader.merge_into_store(store, loader.latest_versions(records))
    runs = sorted(r.load_run for r in records.select("load_run").distinct().collect())
    assert len(runs) > 1
    stepwise = store
    for run in runs:
        stepwise = loader.merge_into_store(
            stepwise.drop("from_files"), loader.latest_versions(records.where(F.col("load_run") == run))
        )
    cols = [c for c in once.columns if c != "from_files"]
    assert sorted(stepwise.select(cols).collect()) == sorted(once.select(cols).collect())
    records.unpersist()


def test_loading_the_same_files_twice_changes_nothing(spark, small):
    files = remit_jobs.remit_files(spark, small)
    once = loader.latest_versions(loader.claim_records(files))
    twice = loader.latest_versions(loader.claim_records(files.unionByName(files)))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_rollup_totals_equal_detail_totals(spark, small):
    detail = claims_reports.denial_detail(spark, small)
    rollup = claims_reports.procedure_rollup(spark, small)
    assert rollup.agg(F.sum("Count")).first()[0] == detail.count()
    bal_rollup = rollup.agg(F.sum("Total_Balance")).first()[0]
    bal_detail = detail.agg(F.sum("Balance_Amount")).first()[0]
    assert bal_rollup == bal_detail


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_round_trip_is_exact(spark, request, which):
    rows = pipeline.remit_text_round_trip(spark, request.getfixturevalue(which)).collect()
    assert {r.table_name for r in rows} == {"claim_payments", "service_lines", "claim_adjustments"}
    for r in rows:
        assert r.missing == 0 and r.extra == 0 and r.matched > 0, r


def test_analysis_run_writes_both_reports(spark, small, tmp_path):
    paths = pipeline.run_denial_analysis_job(spark, small, str(tmp_path / "run"), stamp="20250701_120000")
    assert paths["detail"].endswith("detailed_denials_20250701_120000.csv")
    assert paths["rollup"].endswith("rollup_denials_20250701_120000.csv")
    detail = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(paths["detail"], "part-*"))))
    assert detail.startswith("\ufeffClaim_ID,".encode())
    lines = detail.split(b"\r\n")
    assert lines[-1] == b"" and not any(b"\n" in line for line in lines)
    merged = pipeline.run_denial_analysis(spark, small)
    assert len(lines) - 2 == merged.count()


def test_later_run_keeps_the_claims_of_earlier_runs(spark, small, tmp_path):
    """Two runs, one after the other and one of them repeated, store what one run over both stores."""
    files = remit_jobs.remit_files(spark, small)
    latest = files.agg(F.max("load_run")).first()[0]
    out, rules = str(tmp_path / "runs"), str(tmp_path / "rules")
    parts = [files.where(F.col("load_run") < latest), files.where(F.col("load_run") == latest)]
    for i, part in enumerate([*parts, parts[1]]):
        last = pipeline.run_denial_analysis_job(spark, small, out, rules, f"run{i}", part)
    once = pipeline.run_denial_analysis_job(spark, small, str(tmp_path / "once"), str(tmp_path / "seeded"), "once", files)
    stored, want = (sorted(map(str, spark.read.parquet(p["claims"]).collect())) for p in (last, once))
    assert stored == want
    assert pipeline.next_load_run(spark, last["versions"]) == latest + 1
    assert pipeline.next_load_run(spark, str(tmp_path / "none")) == 1
    payers = spark.read.parquet(once["claims"]).where("Payer_ID != ''").select("Payer_ID").distinct().count()
    assert spark.read.parquet(once["rules"]).count() == payers


def test_missing_landing_folder_is_left_out(spark, tmp_path):
    from remitflow.sources.files import scan_folders

    with pytest.warns(UserWarning, match="no such landing folder"):
        assert scan_folders(spark, [str(tmp_path / "gone")]).count() == 0


def test_version_log_by_run_equals_one_load(spark, small, tmp_path):
    records = loader.claim_records(remit_jobs.remit_files(spark, small))
    log = str(tmp_path / "versions")
    runs = sorted(r.load_run for r in records.select("load_run").distinct().collect())
    for run in runs:
        pipeline.append_version_log(records.where(F.col("load_run") == run), log)
    pipeline.append_version_log(records.where(F.col("load_run") == runs[0]), log)  # a repeated run
    store = read_claim_store(spark, small)
    got = pipeline.claims_from_log(spark, store, log)
    want = remit_jobs.merge_claim_store(spark, small)
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())


def test_lookup_refresh_replaces_procedures_and_keeps_masters(spark, small, tmp_path):
    store = str(tmp_path / "lookups")
    first = pipeline.refresh_lookups(spark, small, store)
    assert first == {"cpt_profiles": "replaced", "carc_codes": "loaded", "rarc_codes": "loaded"}
    second = pipeline.refresh_lookups(spark, small, store)
    assert second == {"cpt_profiles": "replaced", "carc_codes": "kept", "rarc_codes": "kept"}
    for name in ("cpt_profiles", "carc_codes", "rarc_codes"):
        assert spark.read.parquet(f"{store}/{name}.parquet").count() == spark.read.parquet(
            os.path.join(small, f"{name}.parquet")
        ).count()


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_one_pass_global_and_key_row_numbers(spark, skewed, parts):
    got = row_numbers_with_key(
        skewed, [("value", True), ("id", False)], "key", "rn", "krn", "kn", num_partitions=parts
    )
    order = [F.col("value").desc_nulls_last(), "id"]
    want = skewed.select(
        "id", F.row_number().over(Window.orderBy(*order)).alias("rn"),
        F.row_number().over(Window.partitionBy("key").orderBy(*order)).alias("krn"),
        F.count(F.lit(1)).over(Window.partitionBy("key")).alias("kn"),
    )
    assert sorted(got.select("id", "rn", "krn", "kn").collect()) == sorted(want.collect())


def test_written_remittance_tables_equal_the_queries_and_repeat(spark, small, tmp_path):
    written = pipeline.write_remittance_tables(spark, small, str(tmp_path / "a"))
    first = {r.table_name: r.row_count for r in written.collect()}
    assert set(first) == set(pipeline.REMITTANCE_TABLES)
    for name in pipeline.REMITTANCE_TABLES:
        assert first[name] == getattr(remit_jobs, name)(spark, small).count(), name
    pipeline.write_remittance_tables(spark, small, str(tmp_path / "b")).collect()
    for name in ("claim_payments", "claim_adjustments"):
        a = spark.read.parquet(str(tmp_path / "a" / name))
        b = spark.read.parquet(str(tmp_path / "b" / name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_scan_loads_like_the_listing(spark, small, tmp_path):
    """Files written to folders and scanned give the claims of the same listing rows."""
    from remitflow.sources.files import scan_folders

    rows = [
        r for r in spark.read.parquet(os.path.join(small, "remit_files.parquet")).select("path", "content").collect()
        if r.path.lower().endswith(".edi")
    ][:40]
    for i, r in enumerate(rows):
        folder = tmp_path / "landing" / r.path.split("/")[-2]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{['f', '_', '.', 'a b+'][i % 4]}{i:03d}_{r.path.rsplit('/', 1)[-1]}").write_bytes(bytes(r.content))
    (tmp_path / "landing" / "notes.txt").write_text("not a remittance")
    listing = scan_folders(spark, [str(tmp_path / "landing")])
    assert listing.count() == len(rows)
    got = loader.claim_records(listing).select("Claim_ID", "Status", "Balance_Amount", "Practice_Type")
    want_files = spark.createDataFrame(
        [(i, "r", f"/x/{r.path.split('/')[-2]}/n{i}.edi", 1, bytes(r.content)) for i, r in enumerate(rows)],
        "file_id bigint, root string, path string, load_run int, content binary",
    ).withColumn("modified_at", F.current_timestamp().cast("timestamp_ntz"))
    want = loader.claim_records(want_files).select("Claim_ID", "Status", "Balance_Amount", "Practice_Type")
    assert sorted(got.collect()) == sorted(want.collect())


def test_command_line_run_over_folders(spark, small, tmp_path):
    """The command line loads scanned folders and writes both reports."""
    from remitflow.__main__ import main

    listing = spark.read.parquet(os.path.join(small, "remit_files.parquet"))
    rows = listing.select("path", "content").limit(20).collect()
    for i, r in enumerate(rows):
        folder = tmp_path / "landing" / "practice_a"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"f{i:03d}.edi").write_bytes(bytes(r.content))
    out = tmp_path / "out"
    paths = main([
        "--tables", small, "--out", str(out), "--dirs", str(tmp_path / "landing"), "--stamp", "20250701_000000",
    ])
    merged = spark.read.parquet(paths["claims"])
    assert merged.count() >= spark.read.parquet(os.path.join(small, "claim_store.parquet")).count()
    assert merged.where("from_files AND Practice_Type = 'practice_a'").count() > 0
    assert os.path.isdir(paths["detail"]) and os.path.isdir(paths["rollup"])


def test_later_folder_roots_load_later(spark, small, tmp_path):
    from remitflow.sources.files import scan_folders

    content = spark.read.parquet(os.path.join(small, "remit_files.parquet")).select("content").first().content
    for root in ("first", "second"):
        (tmp_path / root / "practice_a").mkdir(parents=True)
        (tmp_path / root / "practice_a" / "same.edi").write_bytes(bytes(content))
    listing = scan_folders(spark, [str(tmp_path / "first"), str(tmp_path / "second")], load_run=5)
    runs = {r.root.rsplit("/", 1)[-1]: r.load_run for r in listing.select("root", "load_run").collect()}
    assert runs == {"first": 5, "second": 6}
