"""Parsing helpers for values found in remittance text and stored claims.

All helpers return Columns built from Spark built-ins so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# The same, for taking the number out; what follows a number can only be a line end.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?(?=(\r\n|[\r\n])?\z)"

# One percent as an exact decimal factor.
HUNDREDTH = Decimal("0.01")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain signed decimal number."""
    return col_of(c).rlike(PLAIN_DECIMAL)


def amount(c: Column | str, precision: int = 14, scale: int = 2) -> Column:
    """Text to decimal, null when empty, absent or not a plain signed decimal."""
    # Named once, as inside array functions an expression is evaluated wherever it is named.
    return F.regexp_extract(col_of(c), _NUMBER, 0).try_cast(f"decimal({precision},{scale})")


def strip_space(c: Column | str) -> Column:
    """Trim every kind of leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def money(c: Column | str, precision: int = 14) -> Column:
    """Round half up to cents and fix the output type."""
    return F.round(col_of(c), 2).cast(f"decimal({precision},2)")


def blank_to(c: Column | str, default: str) -> Column:
    """'' or null become the default label."""
    c = col_of(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def code_list(c: Column | str) -> Column:
    """A comma list with uneven spaces as an array of trimmed items."""
    return F.transform(F.split(col_of(c), ","), lambda x: F.trim(x))


def parse_loose_date(c: Column | str) -> Column:
    """Free-form denial date to TIMESTAMP_NTZ, or null.

    Accepted after trimming white space: yyyyMMdd, yyyy-MM-dd,
    yyyy-MM-ddTHH:mm:ss and yyyy/M/d (one or two digit month and day).
    The date must exist; anything else (week dates, zone offsets, bare
    years, d/M/yyyy, 2025-1-5) is null.
    """
    s = strip_space(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).cast("int")

    compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
    iso_day = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    iso_time = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    slashed = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    zero = F.lit(0)

    def day(p: str) -> Column:
        return F.try_make_timestamp_ntz(part(p, 1), part(p, 2), part(p, 3), zero, zero, zero)

    return (
        F.when(s.rlike(compact), day(compact))
        .when(s.rlike(iso_day), day(iso_day))
        .when(s.rlike(slashed), day(slashed))
        .when(
            s.rlike(iso_time) & (part(iso_time, 6) < 60),
            F.try_make_timestamp_ntz(
                part(iso_time, 1), part(iso_time, 2), part(iso_time, 3),
                part(iso_time, 4), part(iso_time, 5), part(iso_time, 6),
            ),
        )
    )


def iso_text(ts: Column | str) -> Column:
    """Timestamp as yyyy-MM-ddTHH:mm:ss, '' when null."""
    return F.coalesce(F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(""))


def whole_days_between(start: Column | str, end: Column) -> Column:
    """Whole days from start to end, floored (negative for future dates)."""
    secs = F.timestamp_diff("SECOND", col_of(start), end)
    return F.floor(secs / F.lit(86400)).cast("int")


def as_of_literal(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


_SUM_ZERO = Decimal("0")


def array_sum(arr: Column, value) -> Column:
    """Exact sum of value(x) over an array, nulls counting as 0; 0 when empty."""
    zero = F.lit(_SUM_ZERO).cast("decimal(24,2)")
    return F.aggregate(
        arr, zero, lambda acc, x: (acc + F.coalesce(value(x), F.lit(_SUM_ZERO))).cast("decimal(24,2)")
    )


def array_sum_or_null(arr: Column, value) -> Column:
    """Like SQL SUM over an array: nulls skipped, null when no value is present."""
    zero = F.lit(None).cast("decimal(24,2)")
    return F.aggregate(
        arr,
        zero,
        lambda acc, x: F.when(value(x).isNull(), acc)
        .otherwise(F.coalesce(acc, F.lit(_SUM_ZERO)) + value(x))
        .cast("decimal(24,2)"),
    )
