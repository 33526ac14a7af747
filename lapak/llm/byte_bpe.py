"""Byte-level BPE by a global shuffle of distinct words.

Texts are cut into words, each with the white space before it; no token
crosses such a cut, as the split pattern takes white space only at the start
of a match. Cutting and counting words works on the bytes of many texts at
once. Encoding runs in three steps:

1. Every task explodes its documents into words and their positions. Words
   are dealt out by their hash, each with its number in the block of
   documents it came from; positions stay together by block.
2. Where a word's rows meet, it is encoded once, and its ids are joined to
   all its rows.
3. The ids return to their blocks, and each document is put together by
   position.

What travels is a block's distinct words and a compressed list of word
numbers, not a row per word of text. Decoding joins ids with the table of
token bytes.
"""

from __future__ import annotations

import base64
import functools
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.memory import release

#: How the vocabulary's texts are split; merges stay within a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space of one byte, and what else the split pattern takes for white space, as numbers made of their bytes.
_BLANK = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_WIDE_BLANKS = np.array([int.from_bytes(sign.encode()) for sign in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
                         + "".join(map(chr, range(0x2000, 0x200B)))])


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array of bytes, and how many each text has.

    Cuts leave no gap: a word has the white space before it, and what white
    space ends a text is its last word. White space of more than one byte
    begins no word, as it is rare.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    signs = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]: edges[-1]]
    edges = edges - edges[0]
    blank = _BLANK[signs]
    cut = np.zeros(len(signs) + 1, bool)
    cut[1:-1] = blank[1:] & ~blank[:-1]
    # Within a run of white space no cut is safe.
    after = np.flatnonzero(cut[1:] & np.append(signs[:-1] >= 128, False)) + 1 if len(signs) else edges[:0]
    two = signs[after - 2].astype(int) << 8 | signs[after - 1]
    cut[after[np.isin(two, _WIDE_BLANKS) | np.isin(signs[after - 3].astype(int) << 16 | two, _WIDE_BLANKS)]] = False
    cut[edges] = True
    starts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(signs)])
    return words, np.diff(np.searchsorted(starts, edges))


def words_of(text: str) -> list[str]:
    """The words of one text."""
    return [word.decode() for word in cut_words(pa.array([text]))[0].to_pylist()]


def read_ranks(path: str) -> bytes:
    """The rank file's content; under a megabyte, so it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _token_ids(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_token_ids(ranks), special_tokens={})


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    table = {rank: token for token, rank in _token_ids(ranks).items()}
    return pa.array([table.get(rank, b"") for rank in range(max(table) + 1)], pa.large_binary())


def _squeeze(numbers: np.ndarray) -> bytes:
    """Non-negative 32-bit numbers, compressed: all lowest bytes first, then the next ones."""
    return _compressor().compress(np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


@functools.cache
def _compressor() -> zstandard.ZstdCompressor:
    """One for all the small parts of a block, as making it takes longer than they do."""
    return zstandard.ZstdCompressor()


def _expand(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


class _Block:
    """Documents as word numbers, each part with its own list of distinct words."""

    def __init__(self) -> None:
        self.doc_ids: list[int | None] = []
        self.lengths: list[np.ndarray] = []
        self.codes: list[np.ndarray] = []
        self.words: list[pa.Array] = []
        self.size = self.distinct = 0

    def add(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        words, lengths = cut_words(texts)
        met = words.dictionary_encode()
        self.codes.append(met.indices.to_numpy() + self.distinct)
        self.words.append(met.dictionary)
        self.distinct += len(met.dictionary)
        self.size += len(words)
        self.doc_ids += doc_ids.to_pylist()
        self.lengths.append(lengths)

    def full(self, words: int) -> bool:
        """Whether the block holds ``words`` words, or a quarter as many in its parts' lists."""
        return self.size >= words or 4 * self.distinct >= words

    def rows(self, name: str, buckets: int) -> pa.RecordBatch:
        """A row of positions (bucket null), and a row of words for each bucket that has any."""
        met = pa.concat_arrays(self.words).dictionary_encode()
        codes, words = met.indices.to_numpy()[np.concatenate(self.codes)], met.dictionary
        # The most frequent words get the smallest numbers, which compress best.
        order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        positions, lengths = _squeeze(rank[codes]), _squeeze(np.concatenate(self.lengths))
        # Named after its content: parts of two unequal attempts can never be mixed up.
        name = f"{name}-{xxhash.xxh64_hexdigest(positions + lengths)}"
        bucket = np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)) % buckets
        by_bucket = order[np.argsort(bucket[order], kind="stable")]
        edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        words = words.take(pa.array(by_bucket))
        at, text = np.frombuffer(words.buffers()[1], np.int64), words.buffers()[2]
        rows = [(name, None, self.doc_ids, positions, lengths, None)]
        for i, (start, end) in enumerate(pairwise(edges)):
            if end > start:
                # A part's word numbers rise, so their steps are small.
                rows.append((name, i, None, _squeeze(np.diff(rank[by_bucket[start:end]], prepend=0)),
                             _squeeze(np.diff(at[start: end + 1])), _compressor().compress(text[at[start]: at[end]])))
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _ROW.types)], schema=_ROW)


#: A block's documents (bucket null): doc_ids, the number of each word, the words in each document. Or a part of its
#: words: their numbers as steps, and their lengths and text, then in their place the count of their ids and these ids.
_ROW = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                  ("numbers", pa.binary()), ("sizes", pa.binary()), ("content", pa.binary())])
_SCHEMA = "block string, bucket int, doc_ids array<long>, numbers binary, sizes binary, content binary"


def _stretches(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``flat``, one after the other."""
    return flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def encode_words(ranks: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of ``words`` (bytes), where in them each word's ids start, and how many it has.

    Words that begin with white space and don't end with any are encoded as
    one text: its tokens' lengths tell which word they belong to.
    """
    coder = encoding(ranks)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    signs, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths)
    first, last = signs[ends - lengths], signs[ends - 1]
    joined = _BLANK[first] & ~_BLANK[last] & ~np.isin(last, _WIDE_BLANKS & 0xFF)
    starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    ids = coder.encode_to_numpy(b"".join(words[joined]).decode(), disallowed_special=()).astype(np.int32)
    token_ends = np.cumsum(np.diff(np.frombuffer(token_bytes(ranks).buffers()[1], np.int64))[ids])
    ends = np.searchsorted(token_ends, np.cumsum(lengths[joined]), "right")
    sizes[joined] = np.diff(ends, prepend=0)
    starts[joined] = ends - sizes[joined]
    alone = [coder.encode_ordinary(word.decode()) for word in words[~joined]]
    sizes[~joined] = list(map(len, alone))
    starts[~joined] = len(ids) + np.cumsum(sizes[~joined]) - sizes[~joined]
    return np.concatenate([ids, *(np.array(some, np.int32) for some in alone)]), starts, sizes


def _encode_parts(ranks: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The ids of all words met so far; by a word's number, where its ids start and how many it has.
        numbers, ids, starts, sizes = defaultdict(), array("i"), array("q"), array("q")
        numbers.default_factory = numbers.__len__
        for batch in batches:
            lengths, contents = batch.column("sizes").to_pylist(), batch.column("content").to_pylist()
            for row, content in enumerate(contents):
                if content is None:
                    continue
                edges = np.append(0, np.cumsum(_expand(lengths[row]), dtype=np.int64))
                words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [
                    None, pa.py_buffer(edges), pa.py_buffer(zstandard.decompress(content))]).to_numpy(zero_copy_only=False)
                known = len(numbers)
                at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                if len(numbers) > known:
                    new_ids, new_starts, new_sizes = encode_words(ranks, words[at >= known])
                    starts.frombytes((new_starts + len(ids)).tobytes())
                    sizes.frombytes(new_sizes.tobytes())
                    ids.frombytes(new_ids.tobytes())
                size = np.frombuffer(sizes, np.int64)[at]
                lengths[row] = _squeeze(size)
                contents[row] = _squeeze(_stretches(np.frombuffer(ids, np.int32), np.frombuffer(starts, np.int64)[at], size))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(lengths, pa.binary()), pa.array(contents, pa.binary())],
                                             schema=_ROW)
        numbers.clear()
        del ids, starts, sizes
        release()

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of one block with their ids, for about half a million words at a time."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    parts = [(np.cumsum(_expand(r["numbers"])), _expand(r["sizes"]), _expand(r["content"])) for r in rows if r["content"]]
    (docs,) = [row for row in rows if row["bucket"] is None]
    codes, doc_ids = _expand(docs["numbers"]), docs["doc_ids"]
    n_words = sum(len(numbers) for numbers, _, _ in parts)
    if len(codes) and codes.max() >= n_words:
        raise RuntimeError("a block lacks some of its words")
    size, start, before = np.zeros(n_words, np.int64), np.zeros(n_words, np.int64), 0
    for numbers, sizes, ids in parts:
        ends = np.cumsum(sizes)
        size[numbers], start[numbers] = sizes, ends - sizes + before
        before += len(ids)
    flat = np.concatenate([np.zeros(0, np.int32), *(ids for _, _, ids in parts)])
    edges = np.concatenate(([0], np.cumsum(_expand(docs["sizes"]))))
    first = 0
    while first < len(doc_ids):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + 500_000, "right")) - 1)
        some = codes[edges[first]: edges[last]]
        ends = np.concatenate(([0], np.cumsum(size[some])))
        ids = _stretches(flat, start[some], size[some])
        offsets = ends[edges[first: last + 1] - edges[first]]
        yield pa.RecordBatch.from_arrays([
            pa.array(doc_ids[first:last], pa.int64()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], ["doc_id", "ids"])
        first = last
    del rows, parts, docs, codes, flat, size, start
    release()


def encode_documents(documents: DataFrame, ranks: bytes, buckets: int | None = None,
                     block_words: int = 4_800_000) -> DataFrame:
    """(doc_id, ids) of every row of ``documents``, as tiktoken's ``encode_ordinary`` gives them.

    Reads ``doc_id`` and ``text``. A null text counts as empty and has no
    ids. Repeated rows and null doc_ids come back as often as they came; an
    empty table gives no rows. ``buckets`` is the number of parts that words
    are dealt out to (default: the session's shuffle partitions). Blocks of
    fewer ``block_words`` need less memory, and shuffle more.
    """
    buckets = buckets or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, partition, n = _Block(), TaskContext.get().partitionId(), 0
        for batch in batches:
            # About a sixth of a block at a time.
            sizes, first = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64), 0
            while first < len(batch):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + block_words, "right")))
                some = batch.slice(first, last - first)
                block.add(some.column("doc_id"), some.column("text"))
                first = last
                if block.full(block_words):
                    yield block.rows(f"{partition}-{n}", buckets)
                    block, n = _Block(), n + 1
        if block.doc_ids:
            yield block.rows(f"{partition}-{n}", buckets)
        del block
        release()

    words = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(explode, _SCHEMA)
    met = words.repartition(F.coalesce(F.col("bucket"), F.hash("block")))
    return met.mapInArrow(_encode_parts(ranks), _SCHEMA).groupBy("block").applyInArrow(
        _assemble, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes of the tokens one after the other.

    The table of token bytes has a row per id of the vocabulary, so each task
    holds it and joins by id. Null ids decode to null.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                joined = []
                for ids in some.column("ids"):
                    joined.append(None if ids.values is None else _joined(table.take(ids.values)))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(joined, pa.binary())], ["doc_id", "ids", "decoded"])
        release()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def _joined(tokens: pa.Array) -> bytes:
    """All values of a fresh binary array in one: they lie in its buffer one after the other."""
    return tokens.buffers()[2].to_pybytes()[: tokens.nbytes and int(np.frombuffer(tokens.buffers()[1], np.int64)[len(tokens)])]
