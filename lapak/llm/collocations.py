"""Collocations: phrases whose words stand together more often than chance would have it.

Counting goes from words to pairs, and from frequent phrases to those one word
longer:

1. Texts are gathered into blocks per language, each with a vocabulary of its
   own. Words that are frequent in the whole corpus get numbers by rank of
   frequency, and every block's text is written in those numbers.
2. A block counts its pairs by tiles of the pair table: as numbers go by
   frequency, few tiles hold most pairs. Those are counted at direct
   addresses in a dense array, all others as a sorted list of coordinates.
3. Counts are added up over all blocks. Frequent pairs are ranked and become
   the numbers that the next step pairs with the word behind them, until
   phrases are long enough. A phrase can only be frequent if all its parts
   are, so little is left to count after the first pairs.

What travels is a block's distinct words and pairs, never a row per word of
text, and no table is held whole by any task. Pairs travel packed: a hash deals
them to buckets, and a block sends one compressed row to each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.memory import release
from lapak.operators.ordering import with_group_position
from lapak.session import materialize, publish

#: Marks and line breaks end a piece; no phrase goes beyond it.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ONE_END = bytes.maketrans(_PIECE_ENDS, b"." * len(_PIECE_ENDS))

_PAIRS = pa.struct([("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_STATE = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("grams", pa.binary()), ("words", pa.binary()),
                    ("pairs", pa.list_(_PAIRS))])
_FREQUENT = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("bucket", pa.int64()), ("keys", pa.binary()),
                       ("found", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
_NUMBERED = pa.schema([("block", pa.int64()), ("at", pa.binary()), ("id", pa.binary())])


def pieces(text: str | None) -> list[bytes]:
    """The text's words, A-Z in lower case, with a full stop wherever a piece ends."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_ONE_END).replace(b".", b" . ").split()


def pack(numbers: np.ndarray, size: int = 4) -> bytes:
    """Whole numbers of ``size`` bytes, compressed byte by byte: high bytes are mostly alike."""
    planes = np.ascontiguousarray(numbers.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<i{size}").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit numbers, stored as the steps between them."""
    return pack(np.diff(keys, prepend=0), 8)


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, 8))


def count_pairs(first: np.ndarray, second: np.ndarray, side: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``first << 32 | second``, and how often each occurs."""
    first, second = first.astype(np.int64), second.astype(np.int64)
    tile = (first // side << 32) | second // side
    names, sizes = np.unique(tile, return_counts=True)
    keys, counts, left = [], [], np.ones(len(tile), bool)
    # A tile is worth a dense array if it holds a pair for every eighth cell or more.
    for name in names[8 * sizes >= side * side]:
        inside = tile == name
        left &= ~inside
        cells = np.bincount((first[inside] % side) * side + second[inside] % side, minlength=side * side)
        found = np.flatnonzero(cells)
        keys.append(((name >> 32) * side + found // side << 32) | (name & 0xFFFFFFFF) * side + found % side)
        counts.append(cells[found])
    sparse, times = np.unique(first[left] << 32 | second[left], return_counts=True)
    return np.concatenate([*keys, sparse]), np.concatenate([*counts, times])


def _text_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """One row per block and language: text in the block's own word numbers (-1 ends a piece), words and their counts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks, size = TaskContext.get().partitionId() << 32, 0, 0
        open_blocks: dict[str, tuple[defaultdict, list]] = {}

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal blocks, size
            for lang, (numbers, parts) in open_blocks.items():
                text = np.concatenate(parts) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([task + blocks]), pa.array([lang]), pa.array([pack(text)]),
                    pa.array([list(numbers)[1:]], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                    pa.array([np.bincount(text[text >= 0], minlength=len(numbers) - 1)], pa.list_(pa.int64()))],
                    ["block", "lang", "words", "names", "counts"])
                blocks += 1
            open_blocks.clear()
            size = 0

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if lang not in open_blocks:
                    numbers = defaultdict(None, {b".": 0})
                    numbers.default_factory = numbers.__len__
                    open_blocks[lang] = numbers, []
                numbers, parts = open_blocks[lang]
                words = pieces(text)
                parts.append(np.fromiter(map(numbers.__getitem__, [*words, b"."]), np.int32, len(words) + 1))
                size += len(words) + 1
                if size >= block_words:
                    yield from close()
        yield from close()
        release()

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        gather, "block long, lang string, words binary, names array<string>, counts array<long>")


def _frequent(rows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(the frequent words of each block with their numbers, one row per frequent word: lang, key, n, id).

    ``rows`` has a block's distinct words: block, lang, key, ``at`` (the
    word's number in the block) and n. A word has no more rows than there are
    blocks.
    """
    total = F.sum("n").over(Window.partitionBy("lang", "key"))
    kept = publish(rows.withColumn("n", total).where(F.col("n") >= least), "frequent_phrases")
    ranked = with_group_position(kept.select("lang", "key", "n").distinct(), ["lang"], [F.col("n").desc(), F.col("key")], "id")
    ids = ranked.select("lang", "key", "n", "id")
    return kept.select("block", "lang", "key", "at").join(ids.drop("n"), ["lang", "key"]).select("block", "at", "id"), ids


def _by_bucket(keys: np.ndarray, counts: np.ndarray, buckets: int) -> list[dict]:
    """A block's distinct keys and their counts, packed by bucket (a hash of the key)."""
    bucket = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    order = np.lexsort((keys, bucket))
    names, starts = np.unique(bucket[order], return_index=True)
    return [{"bucket": int(name), "keys": pack_sorted(keys[part]), "counts": pack(counts[part])}
            for name, part in zip(names, np.split(order, starts[1:]))]


def _frequent_pairs(state: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """What ``_frequent`` gives, for pairs that are packed by bucket: numbers come packed too, in parts of a block.

    A bucket holds the same keys of all blocks, so their counts are added up
    there. Its size is bounded by the number of buckets, as a key has one
    entry per block.
    """
    def add_up(rows: pa.Table) -> pa.Table:
        parts = [unpack_sorted(keys) for keys in rows.column("keys").to_pylist()]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.concatenate([unpack(part) for part in rows.column("counts").to_pylist()])
        total = np.bincount(place, counts).astype(np.int64)
        often = total >= least
        lang, bucket = rows.column("lang")[0].as_py(), rows.column("bucket")[0].as_py()
        kept = [part[mask] for part, mask in zip(parts, np.split(often[place], np.cumsum([len(p) for p in parts])[:-1]))]
        # The bucket's totals stand in a row without a block.
        out = [{"lang": lang, "bucket": bucket, "found": keys[often], "n": total[often]}]
        out += [{"block": block, "lang": lang, "bucket": bucket, "keys": pack_sorted(part)}
                for block, part in zip(rows.column("block").to_pylist(), kept) if len(part)]
        return pa.Table.from_pylist(out, _FREQUENT)

    def number(rows: pa.Table, known: pa.Table) -> pa.Table:
        keys, ids = known.column("key").to_numpy(), known.column("id").to_numpy()
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        return pa.Table.from_pylist([
            {"block": block, "at": packed, "id": pack(ids[np.searchsorted(keys, unpack_sorted(packed))])}
            for block, packed in zip(rows.column("block").to_pylist(), rows.column("keys").to_pylist())], _NUMBERED)

    pairs = state.select("block", "lang", F.explode("pairs").alias("of")).select("block", "lang", "of.*")
    kept = publish(pairs.groupBy("lang", "bucket").applyInArrow(
        add_up, "block long, lang string, bucket long, keys binary, found array<long>, n array<long>"), "frequent_phrases")
    totals = kept.where("block is null").select("lang", "bucket", F.explode(F.arrays_zip("found", "n")).alias("of")).select(
        "lang", "bucket", F.col("of.found").alias("key"), "of.n")
    ids = with_group_position(totals, ["lang"], [F.col("n").desc(), F.col("key")], "id")
    numbered = kept.where("block is not null").select("block", "lang", "bucket", "keys").groupBy("lang", "bucket").cogroup(
        ids.select("lang", "bucket", "key", "id").groupBy("lang", "bucket")).applyInArrow(
        number, "block long, at binary, id binary")
    return numbered, ids


def _longer(blocks: DataFrame, numbered: DataFrame, size: int, buckets: int) -> DataFrame:
    """Each block with its phrases of ``size`` words numbered, and its distinct phrases one word longer with counts."""
    def step(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block) or not len(known):
            return _STATE.empty_table()
        words = unpack(block.column("words")[0].as_py())
        keys = words.astype(np.int64)
        if size > 1:
            keys = _keys(unpack(block.column("grams")[0].as_py()), words, size - 1)
            at = np.concatenate([unpack_sorted(part) for part in known.column("at").to_pylist()])
            ids = np.concatenate([unpack(part) for part in known.column("id").to_pylist()])
        else:
            at, ids = known.column("at").to_numpy(), known.column("id").to_numpy()
        order = np.argsort(at)
        place = order[np.minimum(np.searchsorted(at, keys, sorter=order), len(at) - 1)]
        grams = np.where(at[place] == keys, ids[place], -1).astype(np.int32)
        if size == 1:
            words = grams
        else:
            inside = np.zeros(len(words), bool)
            for i in range(size):
                inside[i:] |= grams[: len(grams) - i] >= 0
            words = np.where(inside, words, -1)
        longer = _keys(grams, words, size)
        longer = longer[longer >= 0]
        found, counts = count_pairs(longer >> 32, longer & 0xFFFFFFFF)
        return pa.Table.from_arrays([
            block.column("block"), block.column("lang"), pa.array([pack(grams)]), pa.array([pack(words)]),
            pa.array([_by_bucket(found, counts, buckets)], pa.list_(_PAIRS))], schema=_STATE)

    return blocks.groupBy("block").cogroup(numbered.groupBy("block")).applyInArrow(
        step, "block long, lang string, grams binary, words binary,"
              " pairs array<struct<bucket: long, keys: binary, counts: binary>>")


def _keys(grams: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Per place, the phrase of ``size`` words there with the word behind it; -1 if a part of that is not frequent."""
    keys = np.full(len(words), -1, np.int64)
    n = len(words) - size
    if n > 0:
        both = (grams[:n] >= 0) & (grams[1: n + 1] >= 0)
        keys[:n][both] = grams[:n][both].astype(np.int64) << 32 | words[size:][both]
    return keys


def phrase_counts(documents: DataFrame, longest: int = 5, least: int = 100,
                  block_words: int = 3_000_000, bucket_pairs: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """(words per lang: lang, total; every word and phrase found ``least`` times or more: lang, phrase, size, n)."""
    blocks = publish(_text_blocks(documents, block_words), "phrase_blocks", compression="zstd")
    names = blocks.select("block", "lang", F.posexplode(F.arrays_zip("names", "counts")).alias("at", "of")).select(
        "block", "lang", F.col("of.names").alias("key"), F.col("at").cast("long"), F.col("of.counts").alias("n"))
    totals = names.groupBy("lang").agg(F.sum("n").alias("total"))
    # A block has no more distinct pairs than words.
    buckets = 1 + (names.agg(F.sum("n")).first()[0] or 0) // bucket_pairs
    numbered, ids = _frequent(names, least)
    words = ids.select("lang", "id", F.col("key").alias("phrase"), "n")
    levels = [words]
    state = blocks.select("block", "lang", F.lit(None).cast("binary").alias("grams"), "words")
    for size in range(1, longest):
        state = publish(_longer(state, numbered, size, buckets), "phrase_blocks", compression="zstd")
        numbered, ids = _frequent_pairs(state, least)
        state = state.drop("pairs")
        # A phrase's text is that of its beginning and the last word's.
        parts = ids.select("lang", "id", "n", F.shiftright("key", 32).alias("first"),
                           F.col("key").bitwiseAND(0xFFFFFFFF).alias("last"))
        begun = levels[-1].select("lang", F.col("id").alias("first"), F.col("phrase").alias("begin"))
        ended = words.select("lang", F.col("id").alias("last"), F.col("phrase").alias("end"))
        levels.append(materialize(parts.join(begun, ["lang", "first"]).join(ended, ["lang", "last"]).select(
            "lang", "id", F.concat_ws(" ", "begin", "end").alias("phrase"), "n")))
    found = levels[0].select("lang", "phrase", F.lit(1).alias("size"), "n")
    for size, level in enumerate(levels[1:], 2):
        found = found.unionByName(level.select("lang", "phrase", F.lit(size).alias("size"), "n"))
    return totals, materialize(found)


def mine_collocations(documents: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100,
                      top: int = 2000, **settings) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts would meet by chance.

    Reads ``lang`` (null counts as ``und``) and ``text`` (null: no words).
    Words are what stands between spaces and tabs, with A-Z in lower case;
    phrases have 2 to ``longest`` of them, none beyond a mark or line break,
    and occur ``least`` times or more. Cutting a phrase in two gives the score
    1000 * a * n / (l * r), rounded down: a, l and r count the phrase and its
    parts, n all words of the language. The lowest-scoring cut counts, on
    equal scores the first. A phrase within a longer one that occurs at
    least ``absorbed`` percent as often is left out.

    Returns lang, rank (from 1), phrase, a, l, r, n and score. Repeated rows
    count as often as they come; an empty table gives no rows.
    """
    totals, found = phrase_counts(documents, longest, least, **settings)
    words = F.split("phrase", " ")
    phrases = found.where("size > 1")
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("w")).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    counts = found.select("lang", "phrase", "n")
    cuts = (
        parts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        # Products may pass 64 bits; whole decimals hold them exactly.
        .withColumn("score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))"
                                    " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
    # If any longer phrase is frequent enough, so is the one that is a single word longer.
    inner = phrases.where("size > 2").select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))
    ).alias("phrase"), F.col("n").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    ranked = with_group_position(kept.select("lang", "phrase", "a", "cut.*"), ["lang"],
                                 [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], "rank", 1)
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
