"""Words and small helpers shared by the text operators.

A word is a run of characters other than ASCII white space. On UTF-8 bytes
that is exactly what ``bytes.split()`` gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Give it narrow, materialized tables: the count reads them once more.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
