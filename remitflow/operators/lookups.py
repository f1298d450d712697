"""Joining the small dimension tables.

Reason, remark, procedure and payer lookups are fixed-size tables (tens of
rows). They are broadcast only after their row count is checked against a
bound; a lookup that has grown past it is joined with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for df only when it has at most ``limit`` rows."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
