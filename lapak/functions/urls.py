"""Canonical listing URLs, computed as Spark column expressions.

A raw link is stripped, split into RFC 3986 components with a regex, resolved
against the marketplace's base URL (removing dot segments) and reduced to the
listing's identity:

* id URLs (market_a): ``<base>/marketplace/item/<id>/``; host, query and
  fragment are ignored.
* path URLs (pasar_b): scheme (lower case), host as written and path, without
  query, fragment or ';params' of the last segment; NULL unless the path
  holds ``/item/``.

Spark's ``parse_url`` throws on spaces and keeps ';params', so the split is a
plain regex and dot segments are removed with ``aggregate`` over the path's
segments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.functions.text import strip

# RFC 3986 appendix B, with the scheme restricted to valid scheme characters.
_URI = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


@dataclass(frozen=True)
class UrlBase:
    scheme: str
    authority: str
    path: str


MARKET_A_BASE = UrlBase("https", "www.market-a.example", "")
PASAR_B_BASE = UrlBase("https", "www.pasar-b.example", "/")


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 for absolute paths; other paths are unchanged."""
    segs = F.split(path, "/", -1)
    rest = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1)))
    n = F.size(rest)
    empty = F.array().cast("array<string>")

    def step(acc, x):
        # acc: struct(out array<string>, i int)
        out, i = acc["out"], acc["i"]
        last = i == n - 1
        popped = F.when(F.size(out) > 0, F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0)))).otherwise(out)
        new_out = (
            F.when(x == ".", F.when(last, F.concat(out, F.array(F.lit("")))).otherwise(out))
            .when(x == "..", F.when(last, F.concat(popped, F.array(F.lit("")))).otherwise(popped))
            .otherwise(F.concat(out, F.array(x)))
        )
        return F.struct(new_out.alias("out"), (i + 1).alias("i"))

    folded = F.aggregate(rest, F.struct(empty.alias("out"), F.lit(0).alias("i")), step)
    cleaned = F.concat(F.lit("/"), F.array_join(folded["out"], "/"))
    needs = path.startswith("/") & path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(needs, cleaned).otherwise(path)


def _resolve(raw: Column, base: UrlBase):
    """Resolve a stripped reference against ``base``; returns (scheme, authority, path)."""
    s = strip(raw)
    scheme = F.regexp_extract(s, _URI, 1)
    auth_present = s.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//")
    authority = F.regexp_extract(s, _URI, 2)
    path = F.regexp_extract(s, _URI, 3)
    has_scheme = scheme != ""
    # A reference with the base's own scheme and no authority is taken as
    # relative, as common URL joiners do.
    same_scheme_rel = has_scheme & (F.lower(scheme) == base.scheme) & ~auth_present
    absolute = (has_scheme & ~same_scheme_rel) | auth_present
    rel_path = (
        F.when(path == "", F.lit(base.path))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(F.lit("/"), path))
    )
    out_scheme = F.when(has_scheme, F.lower(scheme)).otherwise(F.lit(base.scheme))
    out_auth = F.when(auth_present, authority).otherwise(F.lit(base.authority))
    out_path = _remove_dot_segments(F.when(absolute, path).otherwise(rel_path))
    return out_scheme, out_auth, out_path


def drop_params(path: Column) -> Column:
    """Drop ';params' from the last path segment."""
    return F.regexp_replace(path, r";[^/]*$", "")


def canonical_id_url(raw, base: UrlBase = MARKET_A_BASE) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    _, _, path = _resolve(raw, base)
    seg = F.regexp_extract(drop_params(path), r"^/marketplace/item/([^/]+)", 1)
    prefix = f"{base.scheme}://{base.authority}/marketplace/item/"
    return F.when(raw.isNotNull() & (seg != ""), F.concat(F.lit(prefix), seg, F.lit("/")))


def canonical_path_url(raw, base: UrlBase = PASAR_B_BASE) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    scheme, auth, path = _resolve(raw, base)
    path = drop_params(path)
    return F.when(
        raw.isNotNull() & path.contains("/item/"), F.concat(scheme, F.lit("://"), auth, path)
    )


def resolve_columns(df, raw: str, page_url: str | None, prefix: str = "_r_", base_parts=None):
    """``df`` with ``raw`` resolved against ``page_url`` as three columns.

    Adds ``<prefix>scheme`` (lower case), ``<prefix>auth`` and
    ``<prefix>path`` (dot segments removed). ``base_parts`` may give the
    base's (scheme, authority, path) as columns instead of ``page_url``.
    Each stage is its own
    projection, so the parts are computed once instead of being repeated
    inside every expression that reads them.
    """
    s = strip(F.col(raw))
    if base_parts is None:
        page = F.col(page_url)
        base_parts = (F.lower(F.regexp_extract(page, _URI, 1)), F.regexp_extract(page, _URI, 2),
                      F.regexp_extract(page, _URI, 3))
    staged = df.select(
        "*",
        base_parts[0].alias(f"{prefix}bs"),
        base_parts[1].alias(f"{prefix}ba"),
        base_parts[2].alias(f"{prefix}bp"),
        F.regexp_extract(s, _URI, 1).alias(f"{prefix}s"),
        s.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//").alias(f"{prefix}has_auth"),
        F.regexp_extract(s, _URI, 2).alias(f"{prefix}a"),
        F.regexp_extract(s, _URI, 3).alias(f"{prefix}p"),
    )
    def c(n):
        return F.col(f"{prefix}{n}")

    has_scheme = c("s") != ""
    same_scheme_rel = has_scheme & (F.lower(c("s")) == c("bs")) & ~c("has_auth")
    absolute = (has_scheme & ~same_scheme_rel) | c("has_auth")
    merged_dir = F.when((c("ba") != "") & (c("bp") == ""), F.lit("/")).otherwise(
        F.regexp_extract(c("bp"), r"^(.*/)", 1))
    rel_path = (
        F.when(c("p") == "", c("bp"))
        .when(c("p").startswith("/"), c("p"))
        .otherwise(F.concat(merged_dir, c("p")))
    )
    staged = staged.select(
        "*",
        F.when(has_scheme, F.lower(c("s"))).otherwise(c("bs")).alias(f"{prefix}scheme"),
        F.when(c("has_auth"), c("a")).otherwise(c("ba")).alias(f"{prefix}auth"),
        F.when(absolute, c("p")).otherwise(rel_path).alias(f"{prefix}raw_path"),
    )
    staged = staged.withColumn(f"{prefix}path", _remove_dot_segments(c("raw_path")))
    return staged.drop(*[f"{prefix}{n}" for n in ("bs", "ba", "bp", "s", "has_auth", "a", "p", "raw_path")])


def canonical_from_parts(marketplace, scheme, auth, path, a_base: UrlBase = MARKET_A_BASE) -> Column:
    """Canonical link of an already resolved URL, by the marketplace's rule."""
    m = F.col(marketplace) if isinstance(marketplace, str) else marketplace
    p = drop_params(F.col(path))
    seg = F.regexp_extract(p, r"^/marketplace/item/([^/]+)", 1)
    id_url = F.when(seg != "", F.concat(
        F.lit(f"{a_base.scheme}://{a_base.authority}/marketplace/item/"), seg, F.lit("/")))
    path_url = F.when(p.contains("/item/"), F.concat(F.col(scheme), F.lit("://"), F.col(auth), p))
    return F.when(m == "market_a", id_url).otherwise(path_url)


def with_canonical(df, raw: str, marketplace, out: str = "link"):
    """``df`` with ``out``: the canonical link of column ``raw`` by the marketplace's rule.

    ``marketplace`` is a column name or a literal 'market_a' / 'pasar_b'.
    The reference is resolved against the marketplace's base URL in staged
    projections (``resolve_columns``), then reduced by the id or path rule.
    """
    if marketplace in ("market_a", "pasar_b"):
        market = F.lit(marketplace)
    else:
        market = F.col(marketplace)
    is_a = F.col("_c_market") == "market_a"
    parts = (
        F.when(is_a, F.lit(MARKET_A_BASE.scheme)).otherwise(F.lit(PASAR_B_BASE.scheme)),
        F.when(is_a, F.lit(MARKET_A_BASE.authority)).otherwise(F.lit(PASAR_B_BASE.authority)),
        F.when(is_a, F.lit(MARKET_A_BASE.path)).otherwise(F.lit(PASAR_B_BASE.path)),
    )
    staged = resolve_columns(df.withColumn("_c_market", market), raw, None, prefix="_c_", base_parts=parts)
    canon = F.when(F.col(raw).isNotNull(), canonical_from_parts("_c_market", "_c_scheme", "_c_auth", "_c_path"))
    keep = [c for c in staged.columns if not c.startswith("_c_") and c != out]
    # The link leaves through a generator: a filter on it (or the not-null
    # filter a join infers) then stays above this step instead of being
    # pushed below it with the whole resolution inlined a second time.
    return staged.select(*keep, F.inline(F.array(F.struct(canon.alias(out)))))
