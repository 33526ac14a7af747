"""Token counts through a cache keyed by content and tokenizer digests.

A text's tokens depend on its content and on the tokenizer file alone. Their
two digests are joined to the stored counts; only contents without one are
encoded, each once, and appended to the cache.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from lapak.llm.byte_bpe import SPLIT_PATTERN
from lapak.session import storage_root

_CACHE = "content string, tokenizer string, n_tokens long"


@functools.lru_cache(maxsize=2)
def token_counter(kind: str, file: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, as the file's own library gives them without added tokens."""
    if kind == "model":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=file)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if ranked := _as_ranks(json.loads(file)):
        return lambda texts: [len(ranked.encode_to_numpy(text, allowed_special="all")) for text in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _as_ranks(settings: dict) -> tiktoken.Encoding | None:
    """A plain byte-level BPE as tiktoken runs it, which gives the same tokens five times faster; else None.

    Plain means: texts are not changed first, and ids follow the order of merges.
    """
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split["use_regex"]
             and not split["add_prefix_space"] and not settings["normalizer"]
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(token[k] for token in settings["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))
    if not plain:
        return None
    merges = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][merged] for merged in merges]
    if ids != sorted(set(ids)):
        return None
    # The file writes bytes as printable characters: those that print stand for themselves, the rest follow from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("from-json", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _stored(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(content, n_tokens) of this tokenizer; runs at the same time may have stored a content twice."""
    try:
        rows = spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        rows = spark.createDataFrame([], _CACHE)
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``documents``.

    Reads ``doc_id`` and ``text``. A null text counts as an empty one, the
    only normalisation that can't change a count. ``tokenizer_path`` names a
    ``.json`` file for the tokenizers library or a ``.model`` file for
    sentencepiece. ``cache`` is a folder that all executors share, kept from
    run to run; it need not exist. Rows come back as often as they came; an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    kind = tokenizer_path.rpartition(".")[2]
    with open(tokenizer_path, "rb") as source:
        file = source.read()
    version = hashlib.sha256(file).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.sha2(text, 256).alias("content"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_all = token_counter(kind, file)
        for batch in batches:
            counts = [n for at in range(0, len(batch), 500)
                      for n in count_all(batch.column("text").slice(at, 500).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(batch), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    misses = keyed.select("content", "text").join(_stored(spark, cache, version), "content", "left_anti")
    misses.dropDuplicates(["content"]).mapInArrow(count, _CACHE).write.mode("append").parquet(cache)
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").join(
        _stored(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def default_cache(spark: SparkSession) -> str:
    """The token count cache in the session's shared folder."""
    return f"{storage_root(spark)}/token-counts"
