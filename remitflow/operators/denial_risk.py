"""How likely a payer is to deny a claim, learnt from the claims it has answered.

A logistic regression over what is known when a claim is sent: who sends it to
whom, its diagnosis, services and modifiers, a missing authorization, how late
it comes, and whether another claim billed the same service before.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow import AS_OF
from remitflow.functions.values import parse_loose_date
from remitflow.operators.ledger import DENIED, REVERSAL
from remitflow.operators.submissions import SERVICE, service_lines
from remitflow.sources.scratch import materialize

TAUGHT_BEFORE = "2025-01-01"
FEATURES = 1 << 14
#: Prior weight of each trait, in claims: a trait seen on fewer claims says little.
CAUTION = 10.0
DELAY_STEP, LONGEST_DELAY = 15, 360


def first_answers(submissions: DataFrame, posted: DataFrame, before: str = TAUGHT_BEFORE) -> DataFrame:
    """status of the first answer to each claim ID and day of submission, if produced before a day.

    Only one posting per claim and day of production meets the days of
    submission, so a claim ID with very many rows makes no large join.
    """
    produced = F.to_date(parse_loose_date("txn_production_date"))
    answers = posted.select("claim_id", "file_id", "claim_seq", "status", produced.alias("produced")).where(
        (F.col("claim_id") != "") & (F.col("produced") < F.to_date(F.lit(before))) & ~F.col("status").eqNullSafe(F.lit(REVERSAL))
    )
    daily = answers.groupBy("claim_id", "produced").agg(F.min(F.struct("file_id", "claim_seq", "status")).alias("posting"))
    days = submissions.where(F.col("submitted_at") < F.lit(before).cast("timestamp_ntz")).select(
        "claim_id", F.to_date("submitted_at").alias("sent_on")
    ).distinct()
    return days.join(daily, "claim_id").where("produced >= sent_on").groupBy("claim_id", "sent_on").agg(
        F.min(F.struct("produced", "posting")).alias("first")
    ).select("claim_id", "sent_on", F.col("first.posting.status").alias("status"))


def billed_before(submissions: DataFrame) -> DataFrame:
    """submission_id of claims with a service that another claim billed first. Unsent claims come last."""
    place = F.struct(F.coalesce("submitted_at", F.lit("9999-12-31").cast("timestamp_ntz")).alias("at"), "submission_id")
    lines = service_lines(submissions, "submitted_at").withColumn("place", place)
    first = lines.where("member_id IS NOT NULL").groupBy(*SERVICE).agg(F.min(F.struct("place", "claim_id")).alias("first"))
    again = lines.select("submission_id", "claim_id", "place", *SERVICE).join(first, SERVICE)
    return again.where("first.place < place AND first.claim_id != claim_id").select("submission_id").distinct()


def _named(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))


def _traits(as_of: str) -> Column:
    """What is known of a claim when it is sent, as words."""
    none = F.array().cast("array<string>")
    lines = F.filter("lines", lambda x: x.isNotNull())
    codes = F.transform(lines, lambda x: x["procedure_code"])
    modifiers = F.transform(lines, lambda x: F.array_join(F.array_sort(F.array_distinct(F.coalesce(x["modifiers"], none))), " "))
    sent_on = F.coalesce(F.to_date("submitted_at"), F.to_date(F.lit(as_of)))
    waited = F.date_diff(sent_on, F.array_min(F.transform(lines, lambda x: x["service_date"])))
    late = F.least(F.floor(waited / DELAY_STEP) * DELAY_STEP, F.lit(LONGEST_DELAY))
    diagnosis, payer = F.get("diagnoses", F.lit(0)), F.upper("payer_id")
    single = F.array(
        _named("payer", payer), _named("practice", F.col("practice")), _named("provider", F.concat_ws(" ", "practice", "provider_id")),
        _named("has provider", F.col("provider_id").isNotNull()), _named("diagnosis", diagnosis),
        # The last place of a diagnosis tells how exact it is.
        _named("diagnosis detail", F.right(diagnosis, F.lit(1))), _named("member ID length", F.length(F.trim("member_id"))),
        _named("sent again", F.col("frequency_code")), _named("authorized", F.col("prior_auth").isNotNull()),
        _named("late", late), _named("late for payer", F.concat_ws(" ", payer, late)), _named("billed before", F.col("billed_before")),
    )
    unauthorized = F.when(F.col("prior_auth").isNull(), codes)
    listed = {"procedure": codes, "modifiers": modifiers, "unauthorized": unauthorized}
    return F.concat(single, *[F.transform(F.coalesce(v, none), partial(_named, k)) for k, v in listed.items()])


def predict_denials(submissions: DataFrame, posted: DataFrame, taught_before: str = TAUGHT_BEFORE, as_of: str = AS_OF) -> DataFrame:
    """denial_probability of every claim that is unsent or was sent on or after a day.

    Claims sent before that day teach, if their first answer was produced
    before it too; later remittances change nothing. An unsent claim is judged
    as if sent on ``as_of``. Without both denied and other answers to learn
    from, every probability is null.
    """
    sent, day = F.col("submitted_at"), F.lit(taught_before).cast("timestamp_ntz")
    known = submissions.withColumn("sent_on", F.to_date(sent)).join(first_answers(submissions, posted, taught_before), ["claim_id", "sent_on"], "left")
    known = known.withColumn("label", F.when(sent < day, (F.col("status") == DENIED).cast("double")))
    again = billed_before(submissions).withColumn("again", F.lit(True))
    described = known.join(again, "submission_id", "left").withColumn("billed_before", F.coalesce("again", F.lit(False))).select(
        "submission_id", "claim_id", "label", (sent.isNull() | (sent >= day)).alias("asked"), _traits(as_of).alias("traits")
    )
    rows = materialize(described.where("asked OR label IS NOT NULL"), "claim-traits")
    hashed = HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    asked = hashed.where("asked")
    taught = hashed.where("label IS NOT NULL")
    n, denied = taught.agg(F.count("label"), F.sum("label")).first()
    if not n or denied in (0, n):
        return asked.select("submission_id", "claim_id", F.lit(None).cast("double").alias("denial_probability"))
    model = LogisticRegression(regParam=CAUTION / n, standardization=False, maxIter=100).fit(taught.select("features", "label"))
    # Rounded, as sums over tasks may differ in their last digits from run to run.
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(asked).select("submission_id", "claim_id", chance.alias("denial_probability"))
