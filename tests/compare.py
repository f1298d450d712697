"""Comparing a Spark result with the same query answered by DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "remit_files", "claim_store", "claim_submissions", "payer_rules", "payer_directory", "practices", "fee_schedule",
    "carc_codes", "rarc_codes", "cpt_profiles", "reason_aliases",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = [c.lower() for c in df.columns]
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0].lower() for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    scols, srows = rows_of_spark(df)
    qcols, qrows = rows_of_sql(con, sql)
    assert scols == qcols, (scols, qcols)
    if not ordered:
        srows, qrows = sorted(srows, key=_key), sorted(qrows, key=_key)
    assert len(srows) == len(qrows), (len(srows), len(qrows))
    for a, b in zip(srows, qrows):
        assert a == b, (a, b)
    return len(srows)
