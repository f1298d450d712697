"""Physical plans stay JVM-side and keep the cheap strategies they rely on."""

import inspect
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from remitflow.plans import claims_reports, remit_jobs
from remitflow.operators import scoring
from remitflow.sources.tables import payer_rules_lookup, read_claim_store, read_table

JOBS = sorted(
    (f"{m.__name__}.{name}", fn)
    for m in (claims_reports, remit_jobs)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_in_the_plan(spark, small, capsys, name, job):
    text = plan_text(job(spark, small), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_top_k_candidates_are_a_per_partition_limit(spark, small, capsys):
    e = scoring.expected_by_payer(
        read_claim_store(spark, small), payer_rules_lookup(read_table(spark, small, "payer_rules"))
    ).select("Expected_Raw")
    first = e.withColumn("rn", F.row_number().over(Window.orderBy(F.col("Expected_Raw").desc_nulls_last())))
    text = plan_text(first.where("rn <= 100"), capsys)
    assert "TakeOrderedAndProject" in text or "WindowGroupLimit" in text


def test_stored_claim_scan_reads_only_needed_columns(spark, small, capsys):
    text = plan_text(claims_reports.top_denials_with_ties(spark, small), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "balance_amount" in line]
    assert scans and all("denial_date" not in line and "cpt_code" not in line for line in scans)


def test_listing_is_spread_only_when_its_scan_has_few_splits(spark, small, capsys, tmp_path):
    from remitflow.sources.files import read_listing

    one_split = plan_text(read_listing(spark, small), capsys)
    assert "REPARTITION_BY_NUM" in one_split
    many = tmp_path / "many"
    many.mkdir()
    listing = spark.read.parquet(f"{small}/remit_files.parquet")
    listing.repartition(4 * spark.sparkContext.defaultParallelism).write.parquet(str(many / "remit_files.parquet"))
    split = plan_text(read_listing(spark, str(many)), capsys)
    assert "REPARTITION_BY_NUM" not in split


def test_listing_in_one_row_group_is_spread_however_many_splits_its_file_has(spark, capsys, tmp_path):
    """Made-up files of noise, so that the stored table is large enough for a split per core."""
    from remitflow.sources.files import read_listing

    cores = spark.sparkContext.defaultParallelism
    content = [os.urandom(1 << 20) for _ in range(5 * cores)]
    pq.write_table(pa.table({"file_id": range(len(content)), "length": [len(c) for c in content], "content": content}), tmp_path / "remit_files.parquet")
    assert spark.read.parquet(f"{tmp_path}/remit_files.parquet").rdd.getNumPartitions() >= cores
    listing = read_listing(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in plan_text(listing, capsys)
    assert listing.select("file_id", F.spark_partition_id().alias("task")).agg(F.count("file_id"), F.countDistinct("task") > 1).first() == (5 * cores, True)


def test_list_price_comparison_parses_each_amount_once(spark, small, capsys):
    text = plan_text(remit_jobs.charge_vs_list_price(spark, small), capsys)
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert filters and not any("regexp_extract" in line for line in filters)
