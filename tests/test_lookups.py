"""Lookup validation finds planted faults and nothing else."""

import os

from pyspark.sql import functions as F

from remitflow.operators import catalogs


def lookups(spark, folder):
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in catalogs.REQUIRED_COLUMNS}


def test_clean_lookups_have_no_violations(spark, small):
    assert catalogs.validate_lookups(lookups(spark, small)).count() == 0


def test_planted_faults_are_reported(spark, small):
    t = lookups(spark, small)
    carc = t["carc_codes"]
    first = carc.orderBy("carc_code").limit(1)
    # Made up for the test: a repeated key, a key of spaces, and a row without a description.
    t["carc_codes"] = (
        carc.unionByName(first)
        .unionByName(first.withColumn("carc_code", F.lit("  ")))
        .unionByName(first.withColumn("carc_code", F.lit("ZZ9")).withColumn("carc_description", F.lit(None)))
    )
    t["rarc_codes"] = t["rarc_codes"].unionByName(
        t["rarc_codes"].limit(1).withColumn("rarc_code", F.lit(None).cast("string"))
    )
    key = first.first().carc_code
    got = {tuple(r) for r in catalogs.validate_lookups(t).collect()}
    assert got == {
        ("carc_codes", key, "carc_code", "duplicate key"),
        ("carc_codes", "  ", "carc_code", "missing value"),
        ("carc_codes", "ZZ9", "carc_description", "missing value"),
        ("rarc_codes", "", "rarc_code", "missing value"),
    }


def test_row_counts_include_repeats(spark, small):
    t = lookups(spark, small)
    t["cpt_profiles"] = t["cpt_profiles"].unionByName(t["cpt_profiles"].limit(2))
    got = {r.table_name: r.row_count for r in catalogs.lookup_row_counts(t).collect()}
    assert got["cpt_profiles"] == spark.read.parquet(os.path.join(small, "cpt_profiles.parquet")).count() + 2
