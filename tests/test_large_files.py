from pyspark.sql import functions as F

from remitflow.operators.loader import loader_claims


def test_payer_and_transaction_carry_over_a_file_of_many_claims(spark):
    """A made-up file of 20,000 claims in two transactions; the payer changes once more inside the second."""
    def claims(n):
        return "CLP*c*1*100*50~CAS*CO*45*50~" * n

    text = (
        "ISA*0~ST*835*1~DTM*405*20250101~N1*PR*First~" + claims(9_000)
        + "SE*1~ST*835*2~DTM*405*20250202~N1*PR*Second~" + claims(1_000)
        + "N1*PR*Third~" + claims(10_000) + "SE*1~"
    )
    files = spark.createDataFrame([(text,), ("",), ("ST*835*1~SE*1~",), ("CLP*alone~",)], "text string")
    claim = files.select(F.explode(loader_claims(F.col("text"))).alias("c"))
    got = claim.groupBy("c.payer", "c.txn_seq", "c.production_date").count().collect()
    assert {tuple(r) for r in got} == {
        ("First", 0, "20250101", 9_000), ("Second", 1, "20250202", 1_000), ("Third", 1, "20250202", 10_000), (None, None, None, 1),
    }


def test_claims_stay_text_until_their_fields_are_read(spark):
    """A made-up file of two claims."""
    files = spark.createDataFrame([("ST*835*1~N1*PR*First~CLP*a*1~CAS*CO*45*5~CLP*b*1~SE*1~",)], "text string")
    claims = files.select(F.inline(loader_claims(F.col("text"))))
    assert [(r.text, r.payer) for r in claims.collect()] == [("CLP*a*1~CAS*CO*45*5", "First"), ("CLP*b*1~SE*1~", "First")]
