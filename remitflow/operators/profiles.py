"""Procedure profiles measured from remittances: denial rate, usual reasons and usual remarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.values import HUNDREDTH
from remitflow.operators.accounting import is_excluded
from remitflow.operators.remit_tables import claim_parts, line_parts, reason_places, remark_array, tagged_in_claim
from remitflow.operators.segments import el, first_segment, once

DENIED = "4"

TOP_REASONS, TOP_REMARKS = 3, 2


def standard_codes(aliases: DataFrame) -> DataFrame:
    """One row with a map from each non-standard reason code to the standard one; of two targets the first by code."""
    known = aliases.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("maps_to").alias("maps_to"))
    return known.agg(F.map_from_entries(F.collect_list(F.struct("code", "maps_to"))).alias("standard"))


def claim_codes(claims: DataFrame) -> DataFrame:
    """Claim rows with their status and the codes of their lines, adjustments and remarks; no amount or date is read.

    Adjustments and remarks are null on claims that are not denied.
    """
    parts, denied = F.col("parts"), F.col("status") == DENIED

    def line(li: Column, k: Column) -> Column:
        return once(F.split(el(first_segment(li), 1), ":"), lambda comps: F.struct(
            k.cast("int").alias("line_seq"), F.get(comps, 0).alias("qualifier"), F.get(comps, 1).alias("procedure_code"),
        ))

    def reasons(s: Column) -> Column:
        return F.transform(reason_places(s["e"]), lambda t: F.struct(
            F.when(s["line_seq"].isNull(), F.lit("claim")).otherwise(F.lit("line")).alias("level"), s["line_seq"].alias("line_seq"),
            el(s["e"], 1).alias("group_code"), F.get(s["e"], t * 3 + 2).alias("reason_code"),
        ))

    cut = claims.select(el(first_segment(F.col("claim_text")), 2).alias("status"), claim_parts(F.col("claim_text")).alias("parts"))
    return cut.select(
        "status", F.transform(line_parts(parts), line).alias("lines"),
        F.when(denied, F.flatten(F.transform(tagged_in_claim(parts, "CAS"), reasons))).alias("adjs"),
        F.when(denied, remark_array(parts)).alias("remarks"),
    )


def coded_lines(accounts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Service lines of standard procedures with the reasons and remarks of the denied ones.

    ``accounts`` comes from :func:`claim_codes` or :func:`remitflow.operators.accounting.claim_accounts`.
    A line's reasons are its own, in standard codes and without patient share
    and ordinary write-downs; a line without any takes those of its claim.
    """
    adjusted = accounts.join(F.broadcast(standard_codes(aliases)), how="cross").withColumn("adjs", F.transform(
        "adjs", lambda a: a.withField("reason_code", F.coalesce(F.try_element_at("standard", a["reason_code"]), a["reason_code"]))
    ))
    # Exploding the lines by name would make Spark filter on them first and parse every line two more times.
    coded = F.filter("lines", lambda line: (line["qualifier"] == "HC") & (line["procedure_code"] != ""))
    lines = adjusted.select(
        F.col("status").eqNullSafe(F.lit(DENIED)).alias("denied"), F.filter("adjs", lambda a: ~is_excluded(a)).alias("adjs"), "remarks",
        F.explode(coded).alias("line"),
    )

    def codes(items: str, field: str, wanted) -> Column:
        return F.array_distinct(F.transform(F.filter(items, wanted), lambda x: x[field]))

    own = codes("adjs", "reason_code", lambda a: a["line_seq"] == F.col("line.line_seq"))
    of_claim = codes("adjs", "reason_code", lambda a: a["level"] == "claim")
    none = F.array().cast("array<string>")
    return lines.select(
        F.col("line.procedure_code").alias("CPT_Code"), "denied",
        F.when(~F.col("denied"), none).when(F.size(own) > 0, own).otherwise(of_claim).alias("reasons"),
        F.when(F.col("denied"), codes("remarks", "remark_code", lambda r: r["line_seq"] == F.col("line.line_seq"))).otherwise(none).alias("remarks"),
    )


def _hundredths(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to hundredths, in whole numbers."""
    return F.floor((part * 20000 + whole) / (whole * 2)).cast("decimal(20,0)") * F.lit(HUNDREDTH)


def build_procedure_profiles(lines: DataFrame, cpt: DataFrame) -> DataFrame:
    """Per procedure: lines, denial rate, most frequent reasons and remarks, and the change from the listed rate.

    Lines and codes are counted together in one aggregation, which combines
    before the shuffle; only the counts per procedure and code are ranked.
    """
    def tagged(kind: str, codes: Column) -> Column:
        return F.transform(codes, lambda c: F.struct(F.lit(kind).alias("kind"), c.alias("code")))

    items = F.concat(tagged("line", F.array(F.lit(""))), tagged("reason", F.col("reasons")), tagged("remark", F.col("remarks")))
    counts = lines.select("CPT_Code", "denied", F.inline(items)).groupBy("CPT_Code", "kind", "code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("denied").alias("n_denied")
    )
    place = F.row_number().over(Window.partitionBy("CPT_Code", "kind").orderBy(F.desc("n"), "code"))
    ranked = counts.withColumn("place", place).where(F.col("place") <= max(TOP_REASONS, TOP_REMARKS))

    def top(kind: str, n: int) -> Column:
        found = F.collect_list(F.when((F.col("kind") == kind) & (F.col("place") <= n), F.struct("place", "code")))
        return F.nullif(F.array_join(F.transform(F.sort_array(found), lambda x: x["code"]), ", "), F.lit(""))

    is_line = F.col("kind") == "line"
    profiles = ranked.groupBy("CPT_Code").agg(
        F.sum(F.when(is_line, F.col("n"))).alias("n_lines"), F.sum(F.when(is_line, F.col("n_denied"))).alias("n_denied"),
        top("reason", TOP_REASONS).alias("Top_CARC_Codes"), top("remark", TOP_REMARKS).alias("Top_RARC_Codes"),
    )
    rate = _hundredths(F.col("n_denied"), F.col("n_lines")).cast("decimal(5,2)")
    listed = cpt.groupBy("CPT_Code").agg(F.max("Denial_Rate_Pct").alias("listed_rate"))
    return profiles.withColumn("Denial_Rate_Pct", rate).join(listed, "CPT_Code", "left").select(
        "CPT_Code", "n_lines", "n_denied", "Denial_Rate_Pct", "Top_CARC_Codes", "Top_RARC_Codes", "listed_rate",
        (F.col("Denial_Rate_Pct") - F.col("listed_rate")).cast("decimal(6,2)").alias("rate_change"),
    )


# Reference SQL over the remittance tables and the lookups.
PROCEDURE_PROFILES_SQL = """
WITH line AS (SELECT l.*, coalesce(c.status = '4', false) AS denied FROM service_lines l JOIN claim_payments c USING (file_id, claim_seq)
              WHERE qualifier = 'HC' AND procedure_code <> ''),
adjusted AS (SELECT * FROM (
               SELECT a.file_id, a.claim_seq, a.line_seq, a.group_code, coalesce(r.maps_to, a.reason_code) AS code
               FROM claim_adjustments a LEFT JOIN (SELECT code AS alias, min(maps_to) AS maps_to FROM reason_aliases GROUP BY code) r ON r.alias = a.reason_code)
             WHERE NOT coalesce((group_code = 'PR' AND code IN ('1', '2', '3')) OR (group_code = 'CO' AND code = '45'), false)),
own AS (SELECT DISTINCT file_id, claim_seq, line_seq, procedure_code, code FROM line JOIN adjusted USING (file_id, claim_seq, line_seq) WHERE denied),
reason AS (SELECT * FROM own UNION ALL
           SELECT DISTINCT l.file_id, l.claim_seq, l.line_seq, l.procedure_code, a.code
           FROM (SELECT * FROM line WHERE denied) l ANTI JOIN own USING (file_id, claim_seq, line_seq)
           JOIN adjusted a ON a.file_id = l.file_id AND a.claim_seq = l.claim_seq AND a.line_seq IS NULL),
remark AS (SELECT DISTINCT file_id, claim_seq, line_seq, procedure_code, remark_code AS code FROM line JOIN line_remarks USING (file_id, claim_seq, line_seq) WHERE denied),
counted AS (SELECT 'reason' AS kind, 3 AS top, procedure_code, code, count(*) AS n FROM reason GROUP BY ALL
            UNION ALL SELECT 'remark', 2, procedure_code, code, count(*) FROM remark GROUP BY ALL),
best AS (SELECT procedure_code, kind, string_agg(code, ', ' ORDER BY n DESC, code) AS codes
         FROM (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY kind, procedure_code ORDER BY n DESC, code) <= top) GROUP BY ALL),
rate AS (SELECT procedure_code, count(*) AS n_lines, count(*) FILTER (denied) AS n_denied FROM line GROUP BY ALL),
listed AS (SELECT cpt_code, max(denial_rate_pct) AS listed_rate FROM cpt_profiles GROUP BY ALL)
SELECT r.procedure_code AS CPT_Code, n_lines, n_denied, (20000 * n_denied + n_lines) // (2 * n_lines) / 100 AS Denial_Rate_Pct,
       a.codes AS Top_CARC_Codes, b.codes AS Top_RARC_Codes, listed_rate,
       (20000 * n_denied + n_lines) // (2 * n_lines) / 100 - listed_rate AS rate_change
FROM rate r LEFT JOIN best a ON a.procedure_code = r.procedure_code AND a.kind = 'reason'
LEFT JOIN best b ON b.procedure_code = r.procedure_code AND b.kind = 'remark' LEFT JOIN listed l ON l.cpt_code = r.procedure_code"""
