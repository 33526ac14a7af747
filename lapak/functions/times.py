"""Collection-time text to UTC instants, and fetch times to collection text.

Spark's timestamp cast accepts forms that are not ISO 8601 ('2026',
'12:30') and rejects valid ones ('2026-01-01T10:00+07:00'), so the shape is
checked with a regex and the instant is built with ``try_make_timestamp``
and an explicit zone. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.functions.text import strip

# YYYY-MM-DD, then optionally any one character, a time HH[:MM[:SS[.fff|.ffffff]]]
# and an offset ±HH:MM. 'Z' is replaced by '+00:00' before matching.
ISO_PATTERN = (
    r"^(?s)([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{6}|[0-9]{3}))?)?)?"
    r"([+-][0-9]{2}:[0-9]{2})?)?$"
)

LOCAL_OFFSET = "+07:00"


def parse_event_time(c) -> Column:
    """UTC instant of ISO 8601 collection-time text, NULL when invalid or blank.

    No offset (or a date alone, meaning midnight) is UTC. Offsets beyond
    ±18:00 and impossible dates or times are invalid.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.replace(strip(c), F.lit("Z"), F.lit("+00:00"))

    def part(i):
        return F.regexp_extract(s, ISO_PATTERN, i)

    ok = s.rlike(ISO_PATTERN)
    hh = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    mi = F.when(part(5) == "", F.lit("00")).otherwise(part(5))
    ss = F.when(part(6) == "", F.lit("00")).otherwise(part(6))
    frac = F.rpad(part(7), 6, "0")
    off = part(8)
    off_h = F.substring(off, 2, 2).try_cast("int")
    off_m = F.substring(off, 5, 2).try_cast("int")
    off_ok = (off == "") | ((off_m < 60) & ((off_h < 18) | ((off_h == 18) & (off_m == 0))))
    time_ok = (hh.try_cast("int") < 24) & (mi.try_cast("int") < 60) & (ss.try_cast("int") < 60)
    secs = F.concat(ss, F.lit("."), frac).try_cast("decimal(16,6)")
    zone = F.when(off == "", F.lit("+00:00")).otherwise(off)
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        hh.try_cast("int"), mi.try_cast("int"), secs, zone,
    )
    return F.when(ok & off_ok & time_ok, ts).cast("timestamp")


def stamp_collected_at(ts, offset_hours: int = 7) -> Column:
    """Render an instant as 'YYYY-MM-DDTHH:MM:SS+07:00', fractions dropped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    local = F.floor(F.unix_micros(ts) / F.lit(1_000_000)) + F.lit(offset_hours * 3600)
    day = F.date_from_unix_date(F.floor(local / 86400).try_cast("int")).cast("string")
    sod = F.pmod(local, F.lit(86400))
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sod, 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, 60).cast("string"), 2, "0")
    sign = "+" if offset_hours >= 0 else "-"
    off = f"{sign}{abs(offset_hours):02d}:00"
    return F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit(off))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).try_cast("int"))
