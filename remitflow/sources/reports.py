"""Writing report files: ordered CSV with a byte order mark and CRLF line ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

BOM = "\ufeff"


def _two_decimals(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (DoubleType, FloatType)) or (isinstance(dtype, DecimalType) and dtype.scale != 2):
        return F.when(c.isNotNull(), F.format_string("%.2f", c.cast("double")))
    return c


def write_csv_report(
    df: DataFrame, path: str, order: Sequence[tuple[Column | str, bool]], columns: Sequence[str] | None = None
) -> str:
    """Write df as a CSV report folder at path.

    ``order`` lists (value, descending) sort keys, which need not be among
    the written ``columns`` (default: all columns of df). The rows are
    range-sorted across tasks, so the part files in order of their names are the
    report in order. Every part is a whole CSV file with its own header, so
    Spark and any other reader get all rows from the folder.
    """
    columns = list(columns or df.columns)
    keys = [(F.col(v) if isinstance(v, str) else v, descending) for v, descending in order]
    ordered = df.orderBy(*[k.desc_nulls_last() if descending else k.asc_nulls_first() for k, descending in keys])
    # The mark stands before the first column's name, at the very start of each part.
    names = [BOM + columns[0], *columns[1:]]
    rendered = ordered.select(*[_two_decimals(df, c).alias(name) for c, name in zip(columns, names, strict=True)])
    rendered.write.mode("errorifexists").csv(
        path, header=True, lineSep="\r\n", escape='"', emptyValue="", nullValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return path
