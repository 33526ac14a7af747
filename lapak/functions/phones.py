"""Phone model recognition in listing titles.

A mention is a brand, a model and perhaps a variant. Each part is a pattern
with groups of its own, and one replacement turns a title into the groups of
its first mention, from which the name is put together. Nothing checks that
the model exists, so ``IP68`` reads as ``iPhone 68``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.functions.text import WS_CLASS, nfkc

UNKNOWN = "Unknown"

_GAP = f"[{WS_CLASS}]*"
_BRAND = rf"\b(?:apple[{WS_CLASS}]+)?i(?:[{WS_CLASS}-]*phone|p){_GAP}[-:]?{_GAP}"
# Groups: one digit (a zero before it is left out), or two; their suffix; or a model written in letters.
_MODEL = r"(?:(?:0?([0-9])|([1-9][0-9]))([sc]?)|(x[sr]?|se))"
# Variant names in the order in which they are tried; each pattern is a group.
VARIANTS = {"Pro Max": rf"pro[{WS_CLASS}-]*max", "Pro": "pro", "Max": "max", "Plus": r"plus|\+", "mini": "mini"}
_VARIANT = f"(?:{_GAP}-?{_GAP}(?:" + "|".join(f"({spelling})" for spelling in VARIANTS.values()) + "))?"
MENTION = f"(?iU){_BRAND}{_MODEL}{_VARIANT}(?![a-z0-9])"


def phone_type(title: Column | str) -> Column:
    """``iPhone <model> [<variant>]`` of the first mention in a title, or ``Unknown``."""
    text = nfkc(F.coalesce(F.col(title) if isinstance(title, str) else title, F.lit("")))
    groups = "/".join(f"${i + 1}" for i in range(4 + len(VARIANTS)))
    part = F.split(F.regexp_replace(text, f"(?s)^.*?{MENTION}.*$", groups), "/")
    model = F.concat(part[0], part[1], F.lower(part[2]), F.upper(part[3]))
    variants = [F.when(part[4 + i] != "", F.lit(name)) for i, name in enumerate(VARIANTS)]
    return F.when(text.rlike(MENTION), F.concat_ws(" ", F.lit("iPhone"), model, *variants)).otherwise(F.lit(UNKNOWN))
