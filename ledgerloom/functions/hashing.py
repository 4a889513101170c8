"""Row fingerprints over tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stand-in for NULL inside the fingerprint text, so NULL and '' hash differently.
NULL_TOKEN = "<null>"
SEPARATOR = "-"


def row_hash(columns: Sequence[str]) -> Column:
    """MD5 (32 lower-case hex digits) of the columns' text forms joined by '-'.

    NULLs become ``NULL_TOKEN`` first because ``concat_ws`` would skip them.
    Dates print as yyyy-MM-dd.  Equal values always give equal hashes; like the
    scheme it follows, the joined text is not escaped, so a separator inside a
    value can collide ('a-b','c' and 'a','b-c').  Change detection therefore
    compares values, and the hash is stored for consumers that want one value.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def with_row_hash(df: DataFrame, check_cols: Sequence[str], name: str = "row_hash") -> DataFrame:
    """Append the fingerprint of ``check_cols`` as column ``name``."""
    return df.withColumn(name, row_hash(check_cols))
