"""A whole table of catalog searches, answered together.

Searches that ask for the same source, rating and text share one filter, so
each distinct filter is looked for once. The catalog is read twice:

1. The first pass only counts: how many rows of each ``seq`` range meet each
   filter. The sums give every search its total, and tell which ranges hold
   the positions that its page needs.
2. The second pass returns rows from those ranges alone, and of each range
   no more than reach to the end of the last page asked for.

So what leaves the text scan grows with the pages returned, not with the
matches. A task finds all texts in one pass over a row with an Aho-Corasick
automaton. Filters travel to the tasks in slices of bounded size; more
filters mean more slices, never another plan.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.text import casefold
from lapak.operators.search import DEFAULT_LIMIT, MAX_LIMIT
from lapak.session import materialize

_KEYS = ["source_key", "rating_key", "text_key"]
_TEXTS = ["source", "condition_rating", "title", "description", "condition_reason"]
_HELD_ROWS = 100_000


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Case-folded filters ('' where off), page bounds and validity of each request."""
    limit = F.coalesce("limit_n", F.lit(DEFAULT_LIMIT)).cast("long")
    offset = F.coalesce("offset_n", F.lit(0)).cast("long")
    folded = [casefold(F.coalesce(name, F.lit(""))).alias(key)
              for name, key in zip(("source", "condition_rating", "query"), _KEYS)]
    return requests.select("request_id", *folded, limit.alias("limit"), offset.alias("offset"),
                           (limit.between(1, MAX_LIMIT) & (offset >= 0)).alias("valid"))


class Filters:
    """Tells which of many filters a catalog row meets."""

    def __init__(self, filters: list[tuple[int, str, str, str]]):
        import ahocorasick

        by_text: dict[str, dict[tuple[str, str], int]] = {}
        for number, source, rating, text in filters:
            by_text.setdefault(text, {})[source, rating] = number
        self._without_text = by_text.pop("", {})
        self._texts = ahocorasick.Automaton() if by_text else None
        for text, numbers in by_text.items():
            self._texts.add_word(text, (text, numbers))
        if by_text:
            self._texts.make_automaton()

    def met_by(self, source: str | None, rating: str | None, *texts: str | None) -> Iterator[int]:
        keys = {(s, r) for s in ((source or "").casefold(), "") for r in ((rating or "").casefold(), "")}
        found = [self._without_text]
        if self._texts:
            found += dict(hit for _, hit in self._texts.iter(" ".join(t or "" for t in texts).casefold())).values()
        for numbers in found:
            yield from (numbers[key] for key in keys if key in numbers)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _table(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def count_matches(catalog: DataFrame, filters) -> DataFrame:
    """(filter, range, n): rows of each range that meet each filter; ``filters`` is a broadcast list."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts = Filters(filters.value), Counter()

        def counted() -> pa.RecordBatch:
            rows = [(*key, n) for key, n in counts.items()]
            counts.clear()
            return _table(rows, filter=pa.int64(), range=pa.int64(), n=pa.int64())

        for batch in batches:
            for part, *values in _rows(batch):
                counts.update((number, part) for number in index.met_by(*values))
            if len(counts) > _HELD_ROWS:
                yield counted()
        yield counted()

    counts = catalog.drop("seq", "link").mapInArrow(count, "filter long, range long, n long")
    return counts.groupBy("filter", "range").agg(F.sum("n").alias("n"))


def first_matches(catalog: DataFrame, filters, needs) -> DataFrame:
    """(filter, range, seq, link): matches in the ranges that ``needs`` names.

    ``needs`` is a broadcast list of (filter, range, most): of that range,
    the ``most`` matches of smallest seq are among the rows returned.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = {(number, part): n for number, part, n in needs.value}
        wanted, ranges = {number for number, _ in most}, {part for _, part in most}
        index = Filters([f for f in filters.value if f[0] in wanted])
        held: dict[tuple[int, int], list] = {}
        size = 0

        def found() -> pa.RecordBatch:
            rows = [(*key, *row) for key, rows in held.items() for row in heapq.nsmallest(most[key], rows)]
            held.clear()
            return _table(rows, filter=pa.int64(), range=pa.int64(), seq=pa.int64(), link=pa.string())

        for batch in batches:
            for part, seq, link, *values in _rows(batch):
                if part not in ranges:
                    continue
                for key in ((number, part) for number in index.met_by(*values)):
                    if key in most:
                        held.setdefault(key, []).append((seq, link))
                        size += 1
                if size > _HELD_ROWS:
                    yield found()
                    size = 0
        yield found()

    return catalog.mapInArrow(find, "filter long, range long, seq long, link string")


def _blocks(first: Column, last: Column) -> Column:
    """The blocks of ``MAX_LIMIT`` positions that hold positions ``first`` to ``last``."""
    block = lambda position: F.floor(position / F.lit(MAX_LIMIT))
    return F.explode(F.sequence(block(first), block(last)))


def _answer_slice(catalog: DataFrame, filters: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals (filter, total), and the matches in the wanted blocks (filter, block, position, link)."""
    context = catalog.sparkSession.sparkContext
    listed = context.broadcast([tuple(row) for row in filters.select("filter", *_KEYS).collect()])
    counts = materialize(count_matches(catalog, listed))
    earlier = Window.partitionBy("filter").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    needs = materialize(
        before.withColumn("block", _blocks(F.col("before"), F.col("before") + F.col("n") - 1))
        .join(blocks, ["filter", "block"]).groupBy("filter", "range", "before")
        .agg(F.least(F.max("n"), (F.max("block") + 1) * MAX_LIMIT - F.col("before")).alias("most")))
    needed = context.broadcast([tuple(row) for row in needs.select("filter", "range", "most").collect()])
    rows = materialize(first_matches(catalog, listed, needed))
    listed.destroy()
    needed.destroy()
    rank = F.row_number().over(Window.partitionBy("filter", "range").orderBy("seq", "link")) - 1
    found = rows.withColumn("rank", rank).join(needs, ["filter", "range"]).where("rank < most").select(
        "filter", (F.col("before") + F.col("rank")).alias("position"), "link")
    return (counts.groupBy("filter").agg(F.sum("n").alias("total")),
            found.withColumn("block", F.floor(F.col("position") / F.lit(MAX_LIMIT))))


def answer_requests(requests: DataFrame, catalog: DataFrame, range_rows: int = 5_000, slice_filters: int = 5_000,
                    slice_bytes: int = 8 << 20) -> DataFrame:
    """Answer every search request: one row per returned listing, or one row when none.

    Output: request_id, valid, total, has_more, position, link. An invalid
    request (limit outside 1 to 500, negative offset) has only its id and
    ``valid``. ``range_rows`` is the width of a ``seq`` range; a slice of
    filters holds about ``slice_filters`` filters or ``slice_bytes`` bytes of
    text at most. Neither changes the result.
    """
    prepared = prepare_requests(requests)
    valid = prepared.where("valid").drop("valid")
    filters = materialize(valid.select(*_KEYS).distinct().withColumn("filter", F.monotonically_increasing_id()))
    asked = materialize(valid.join(filters, _KEYS).drop(*_KEYS))
    page_blocks = _blocks(F.col("offset"), F.col("offset") + F.col("limit") - 1)
    blocks = asked.select("filter", page_blocks.alias("block")).distinct()

    texts = [F.col(c) if c in catalog.columns else F.lit(None).cast("string").alias(c) for c in _TEXTS]
    rows = catalog.select(F.floor(F.col("seq") / F.lit(range_rows)).alias("range"), F.col("seq").cast("long"),
                          F.coalesce("link", F.lit("")).alias("link"), *texts)
    size = filters.agg(F.count("*").alias("n"), F.sum(sum(F.octet_length(k) for k in _KEYS)).alias("bytes")).first()
    slices = max(1, math.ceil(size["n"] / slice_filters), math.ceil((size["bytes"] or 0) / slice_bytes))
    own = F.pmod(F.xxhash64("filter"), F.lit(slices))
    answers = [_answer_slice(rows, filters.where(own == i), blocks.where(own == i)) for i in range(slices)]
    totals, found = (reduce(DataFrame.unionByName, part) for part in zip(*answers))

    total = F.coalesce("total", F.lit(0)).cast("long")
    asked = asked.join(totals, "filter", "left").withColumn("total", total)
    pages = asked.withColumn("block", page_blocks).join(found, ["filter", "block"]).where(
        "position >= offset and position < offset + limit").select("request_id", "position", "link")
    has_more = F.col("offset") + F.col("limit") < F.col("total")
    answered = asked.join(pages, "request_id", "left").select(
        "request_id", F.lit(True).alias("valid"), "total", has_more.alias("has_more"), "position", "link")
    return answered.unionByName(prepared.where(~F.col("valid")).select("request_id", "valid"), allowMissingColumns=True)
