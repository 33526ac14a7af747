"""Text column functions: Unicode strip, case folding, NFKC and label keys.

Spark has no NFKC normalization and no full Unicode case folding, and its
``trim`` only removes ASCII spaces. These helpers keep ASCII values on the
JVM (where folding is plain ``lower`` and NFKC is the identity) and send only
non-ASCII values to an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The 29 characters Python's str.isspace() accepts (what str.strip() removes),
# in code-point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Java regex character class body matching exactly WHITESPACE.
WS_CLASS = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode whitespace at both ends, as ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean(c) -> Column:
    """Null becomes '' and both ends are stripped."""
    return strip(F.coalesce(_col(c), F.lit("")))


def blank(c) -> Column:
    """True when the value is null or only whitespace."""
    return clean(c) == F.lit("")


def is_ascii(c) -> Column:
    c = _col(c)
    return F.length(c) == F.octet_length(c)


@pandas_udf(StringType())
def _casefold_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


@pandas_udf(StringType())
def _nfkc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def _ascii_or_udf(c: Column, ascii_expr: Column, udf) -> Column:
    # The UDF only ever sees non-ASCII values; ASCII rows get NULL, so the
    # Python worker does almost no work for them.
    ascii_row = is_ascii(c)
    return F.when(c.isNull(), F.lit(None)).when(ascii_row, ascii_expr).otherwise(
        udf(F.when(~ascii_row, c))
    )


def casefold(c) -> Column:
    """Full Unicode case folding (``str.casefold``): 'ß' folds to 'ss'."""
    c = _col(c)
    return _ascii_or_udf(c, F.lower(c), _casefold_udf)


def nfkc(c) -> Column:
    """Unicode NFKC normalization; identity on ASCII."""
    c = _col(c)
    return _ascii_or_udf(c, c, _nfkc_udf)


_SEPARATORS = re.compile(r"[\s_-]+")


@pandas_udf(StringType())
def _label_key_udf(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: _SEPARATORS.sub(" ", unicodedata.normalize("NFKC", v).strip()).casefold()
        if isinstance(v, str) else None
    )


def label_key(c) -> Column:
    """Matching key of a phone-type label.

    NFKC, strip, each run of whitespace, '_' or '-' becomes one space, then
    case folding. Spellings that differ only in case, width or separators get
    the same key. ASCII labels stay on the JVM; others take one Python pass.
    """
    c = _col(c)
    ascii_key = F.lower(F.regexp_replace(strip(c), f"[{WS_CLASS}_-]+", " "))
    return _ascii_or_udf(c, ascii_key, _label_key_udf)


def squash_spaces(c) -> Column:
    """Each run of Unicode whitespace becomes one space."""
    return F.regexp_replace(_col(c), f"[{WS_CLASS}]+", " ")
