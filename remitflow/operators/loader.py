"""The claims loader: one claim record per CLP, then last-write-wins per claim ID.

Claim records follow the loader's own shape (payer name in Payer_ID, billed
charge in Balance_Amount, first two reason codes in CARC_Code / RARC_Code,
service end date in Denial_Date). Records whose CLP03 is present but not a
number are rejected instead of loaded. Versions of a claim are ordered by
(load_run, modified_at, path, claim_seq); the last good version wins as a
whole row. The winner is picked with a ``max_by`` aggregate, which combines
map-side, so a claim ID repeated in many files never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.values import amount, is_plain_decimal
from remitflow.operators.ranking import rank_rows
from remitflow.operators.segments import (
    el, element_of, elements, first_segment, has_qualifier, has_tag, index_where, once, scan, segment_texts, split_before,
    starts_with_tag, until_first, with_text,
)
from remitflow.sources.tables import CLAIM_COLUMNS

VERSION_ORDER = ["load_run", "modified_at", "path", "claim_seq", "file_id"]

PARSED_COLUMNS = ["file_id", "claim_seq", *CLAIM_COLUMNS, "balance_ok"]

# What a stored claim version keeps: the claim and its place in load order.
CLAIM_COLUMNS_FOR_VERSIONS = ["file_id", "claim_seq", "load_run", "modified_at", "path", *CLAIM_COLUMNS]


SPAN_TYPE = "struct<start:int,payer:string,n_st:int,production_date:string>"


def loader_claims(text: Column) -> Column:
    """Per file: the loader's claims, each from a CLP to the next CLP or file end.

    Each claim carries the payer in effect (element 2 of the last N1*PR with
    an element 2 anywhere before its CLP), its transaction (ST segments before
    it, minus one) and that transaction's production date (DTM*405 of its
    header). Only the few places where one of these changes are folded; the
    claims between two such places are cut out as one span, so the time grows
    with the file and not with the square of its claims. Claims stay text: only
    what may hold a payer or a transaction is cut into segments here.
    """
    def change(piece: Column, i: Column) -> Column:
        return F.when((i == 0) | piece.contains("~ST") | piece.contains("~N1*PR*"), once(segment_texts(piece), lambda segs: found_in(segs, i)))

    def found_in(segs: Column, i: Column) -> Column:
        payer = el(elements(F.try_element_at(F.filter(segs, lambda s: s.startswith("N1*PR*")), F.lit(-1))), 2)

        def header_date(last_st: Column) -> Column:
            header = until_first(F.slice(segs, last_st + 1, F.size(segs)), lambda s: has_tag("CLP")(s) | has_tag("SE")(s))
            return element_of(header, has_qualifier("DTM", "405"), 2)

        # Only pieces with an ST have a header to look through.
        return once(F.size(F.filter(segs, has_tag("ST"))), lambda n_st: F.struct(
            (i + 1).alias("start"),
            payer.alias("payer"),
            n_st.alias("n_st"),
            F.when(n_st > 0, once(F.try_element_at(index_where(segs, has_tag("ST")), F.lit(-1)), header_date)).alias("production_date"),
        ))

    def after(s: Column, x: Column) -> Column:
        return F.struct(
            x["start"].alias("start"),
            F.coalesce(x["payer"], s["payer"]).alias("payer"),
            (s["n_st"] + x["n_st"]).alias("n_st"),
            F.when(x["n_st"] > 0, x["production_date"]).otherwise(s["production_date"]).alias("production_date"),
        )

    def claims(pieces: Column) -> Column:
        start = F.struct(
            F.lit(0).alias("start"), F.lit(None).cast("string").alias("payer"),
            F.lit(0).alias("n_st"), F.lit(None).cast("string").alias("production_date"),
        )
        changes = F.filter(F.transform(pieces, change), lambda c: c["payer"].isNotNull() | (c["n_st"] > 0))
        spans = F.concat(F.array(start), scan(changes, start, after, lambda s, x: F.array(after(s, x)), SPAN_TYPE))
        return once(spans, lambda spans: F.flatten(F.transform(spans, lambda s, j: F.transform(
            F.slice(pieces, s["start"] + 1, F.coalesce(F.get(spans, j + 1)["start"], F.size(pieces)) - s["start"]),
            lambda claim: F.struct(
                claim.alias("text"),
                s["payer"].alias("payer"),
                F.when(s["n_st"] > 0, s["n_st"] - 1).cast("int").alias("txn_seq"),
                s["production_date"].alias("production_date"),
            ),
        ))))

    return F.filter(once(split_before(text, ["CLP"]), claims), lambda c: starts_with_tag(c["text"], "CLP"))


def claim_records(files: DataFrame) -> DataFrame:
    """Every CLP of every accepted file as a loader claim record (all versions).

    Keeps the file's load order columns, the raw CLP03 for rejects, and the
    claim's transaction and production date.
    """
    f = with_text(files).select(
        "file_id", "path", "modified_at", "load_run", "practice_type",
        F.posexplode(loader_claims(F.col("text"))).alias("claim_seq", "c"),
    )
    claim = F.col("c.text")
    clp = first_segment(claim)
    raw = el(clp, 3)
    present = raw.isNotNull() & (raw != "")
    # Non-empty values only; '' without any.
    reasons = F.regexp_extract_all(claim, F.lit(r"~CAS\*[^*~]*\*([^*~]+)"), 1)
    procedure = F.regexp_extract(claim, r"~SVC\*HC:([^:*~]+)", 1)
    last_date = F.regexp_extract(claim, r"(?s).*~DTM\*23[23]\*([^*~]*)", 1)
    return f.select(
        "file_id",
        F.col("claim_seq").cast("int").alias("claim_seq"),
        F.col("load_run").cast("int").alias("load_run"),
        "modified_at",
        "path",
        F.coalesce(el(clp, 1), F.lit("")).alias("Claim_ID"),
        F.coalesce(F.col("c.payer"), F.lit("")).alias("Payer_ID"),
        procedure.alias("CPT_Code"),
        F.lit(None).cast("string").alias("Group_Code"),
        F.coalesce(F.get(reasons, 0), F.lit("")).alias("CARC_Code"),
        F.coalesce(F.get(reasons, 1), F.lit("")).alias("RARC_Code"),
        F.when(~present, F.lit(0).cast("decimal(14,2)"))
        .otherwise(amount(raw))
        .alias("Balance_Amount"),
        F.coalesce(el(clp, 2), F.lit("")).alias("Status"),
        last_date.alias("Denial_Date"),
        F.col("practice_type").alias("Practice_Type"),
        (~present | is_plain_decimal(raw)).alias("balance_ok"),
        raw.alias("raw_balance"),
        F.col("c.txn_seq").alias("txn_seq"),
        F.col("c.production_date").alias("production_date"),
    )


def parse_claim_versions(files: DataFrame) -> DataFrame:
    return claim_records(files).select(*PARSED_COLUMNS)


def rejected_claims(records: DataFrame) -> DataFrame:
    """Claim records whose billed amount is not a number."""
    return records.where(~F.col("balance_ok")).select(
        "file_id", "claim_seq", "path", "Claim_ID", "raw_balance",
        F.lit("non-numeric balance").alias("reason"),
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per Claim_ID: its last good version by load order."""
    good = records.where(F.col("balance_ok"))
    payload = F.struct(*[F.col(c) for c in CLAIM_COLUMNS if c != "Claim_ID"])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (
        good.groupBy("Claim_ID")
        .agg(F.max_by(payload, order).alias("w"))
        .select("Claim_ID", *[F.col(f"w.{c}").alias(c) for c in CLAIM_COLUMNS if c != "Claim_ID"])
    )


def version_history(records: DataFrame) -> DataFrame:
    """Every good version numbered in load order within its claim ID."""
    good = records.where(F.col("balance_ok")).select(
        "Claim_ID", "file_id", "claim_seq", "load_run", "path", "modified_at",
        "Balance_Amount", "Status", "CARC_Code",
    )
    ranked = rank_rows(
        good,
        order=[(c, False) for c in VERSION_ORDER],
        keys=["Claim_ID"],
        row_number="version_no",
        count="n_versions",
    )
    return ranked.select(
        "Claim_ID", "file_id", "claim_seq", "load_run", "path",
        F.col("version_no").cast("int").alias("version_no"),
        F.col("n_versions").cast("int").alias("n_versions"),
        (F.col("version_no") == F.col("n_versions")).alias("is_winner"),
        "Balance_Amount", "Status", "CARC_Code",
    )


def merge_into_store(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert file winners into stored claims; stored claims are never deleted.

    A claim ID in both takes the file version as a whole row; stored IDs
    absent from the files keep their row. The anti-join is a shuffle on
    Claim_ID for both sides; no side is assumed small.
    """
    from_files = winners.select(*CLAIM_COLUMNS, F.lit(True).alias("from_files"))
    kept = store.join(winners.select("Claim_ID"), "Claim_ID", "left_anti").select(
        *CLAIM_COLUMNS, F.lit(False).alias("from_files")
    )
    return kept.unionByName(from_files)


def merge_versions_into_store(store: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the last good file version of every claim into stored claims.

    The same result as ``merge_into_store(store, latest_versions(records))``
    in one aggregation: stored rows join the good file versions as the oldest
    version of their claim ID, and one ``max_by`` over (source, load order)
    keeps each ID's last version. The records are read once, both inputs
    shuffle once on Claim_ID, and the aggregate combines map-side, so a claim
    ID repeated in many files or a hot payer never piles up in one task.
    Stored claims are never deleted; rejected records never win.
    """
    types = dict(records.dtypes)
    oldest = F.struct(
        F.lit(0).alias("source"),
        *[F.lit(None).cast(types[c]).alias(c) for c in VERSION_ORDER],
    )
    in_load_order = F.struct(F.lit(1).alias("source"), *[F.col(c) for c in VERSION_ORDER])
    rows = store.select(*CLAIM_COLUMNS, oldest.alias("__o")).unionByName(
        records.where(F.col("balance_ok")).select(*CLAIM_COLUMNS, in_load_order.alias("__o"))
    )
    payload = F.struct(*[F.col(c) for c in CLAIM_COLUMNS if c != "Claim_ID"], F.col("__o.source").alias("source"))
    merged = rows.groupBy("Claim_ID").agg(F.max_by(payload, "__o").alias("w"))
    return merged.select(
        "Claim_ID",
        *[F.col(f"w.{c}").alias(c) for c in CLAIM_COLUMNS if c != "Claim_ID"],
        (F.col("w.source") == 1).alias("from_files"),
    )


def resubmission_changes(records: DataFrame) -> DataFrame:
    """First and winning version of every claim ID loaded more than once.

    ``min_by`` / ``max_by`` over the load order combine map-side, so a claim
    ID repeated in many files is reduced inside each task before the shuffle.
    """
    good = records.where(F.col("balance_ok"))
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    version = F.struct("Balance_Amount", "Status", "CARC_Code")
    agg = good.groupBy("Claim_ID").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min_by(version, order).alias("f"),
        F.max_by(version, order).alias("l"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "Claim_ID", "n_versions",
        F.col("f.Balance_Amount").alias("first_balance"),
        F.col("l.Balance_Amount").alias("last_balance"),
        (F.col("l.Balance_Amount") - F.col("f.Balance_Amount")).cast("decimal(14,2)").alias("balance_change"),
        F.col("f.Status").alias("first_status"),
        F.col("l.Status").alias("last_status"),
        F.col("f.CARC_Code").alias("first_carc"),
        F.col("l.CARC_Code").alias("last_carc"),
        F.coalesce(F.col("f.Status") != F.col("l.Status"), F.lit(False)).alias("status_changed"),
        F.coalesce(F.col("f.CARC_Code") != F.col("l.CARC_Code"), F.lit(False)).alias("reason_changed"),
    )


PAID_STATUSES = ("1", "2", "3")


def appeal_outcomes(records: DataFrame) -> DataFrame:
    """How often claims first seen denied came back paid, per payer and reason.

    A claim counts when its first good version (in load order) has status '4'
    (denied); it is recovered when its winning version has a paid status
    (1, 2 or 3, processed as primary, secondary or tertiary). Claims are
    grouped by the first version's payer and reason; recovered_balance sums
    the winning versions' billed amounts. First and last versions come from
    ``min_by`` / ``max_by``, which combine map-side per claim ID.
    """
    good = records.where(F.col("balance_ok"))
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    version = F.struct("Payer_ID", "CARC_Code", "Status", "Balance_Amount")
    per_claim = good.groupBy("Claim_ID").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(version, order).alias("f"),
        F.max_by(version, order).alias("l"),
    )
    recovered = F.col("l.Status").isin(*PAID_STATUSES)
    agg = (
        per_claim.where(F.col("f.Status") == "4")
        .groupBy(F.col("f.Payer_ID").alias("Payer_ID"), F.col("f.CARC_Code").alias("CARC_Code"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_denied"),
            F.count_if(F.col("__n") > 1).cast("bigint").alias("n_resubmitted"),
            F.count_if(recovered).cast("bigint").alias("n_recovered"),
            F.coalesce(F.sum(F.when(recovered, F.col("l.Balance_Amount"))), F.lit(0))
            .cast("decimal(14,2)").alias("recovered_balance"),
        )
    )
    return agg.withColumn("recovery_rate", F.col("n_recovered").cast("double") / F.col("n_denied").cast("double"))
