"""The text operators applied to the tables of a folder, one function per job.

Each takes a session and the folder that holds ``<table>.parquet`` and
returns the job's whole result. Tokenizer files are read from the folder that
``TOKENIZER_DIR`` names, unless another path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.llm import (byte_bpe, collocations, exact_dedup, html_text, line_dedup, mixing, neighbours, quality_model,
                       quality_rules, simhash, token_counts, toxicity)
from lapak.llm.words import BLANKS, broadcast_if_small
from lapak.session import materialize, new_version_dir, publish
from lapak.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, which decides whether its label may be learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def clean_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line measures of every document, and whether line-first cleaning keeps it."""
    return quality_rules.clean_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def encode_and_decode(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(ranks_path or _tokenizer("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier place holds too."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "document.doc_id", "text", "n_lines", "removed_lines")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 512,
                          cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Give a lasting ``cache`` folder to encode only new texts from run to run;
    by default each run starts with an empty one of its own.
    """
    counted = token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path or _tokenizer("byte_bpe_50k.json"),
        cache or new_version_dir(spark, "token_counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; labels of one fold in three are held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.where(_fold(3) != 1).where("toxic is not null").select("doc_id", "toxic")
    labelled = documents.select("doc_id", "text").join(broadcast_if_small(known, 1_000_000), "doc_id")
    scored = toxicity.score_documents(documents, toxicity.train(labelled))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def _quality_network(documents: DataFrame, labels: DataFrame) -> quality_model.Network:
    return quality_model.train(documents, labels.where(_fold(5) != 0))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; labels of one fold in five are held out from training."""
    documents = read_table(spark, folder, "documents")
    network = _quality_network(documents, read_table(spark, folder, "labels"))
    return quality_model.score_documents(documents, network).select("document.doc_id", "score").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))


# ---------------------------------------------------------------- pipeline stages

def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """The documents that the quality network doesn't reject."""
    network = _quality_network(docs, read_table(spark, folder, "labels"))
    return quality_model.score_documents(docs, network).where(F.col("score") >= threshold).select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    columns = [F.col(f"document.`{name}`").alias(name) for name in docs.columns if name not in ("text", "n_chars")]
    chars = [F.char_length("text").cast("long").alias("n_chars")] if "n_chars" in docs.columns else []
    return cleaned.where((F.col("removed_lines") == 0) | (F.trim(F.col("text"), F.lit(BLANKS)) != "")).select(*columns, "text", *chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    A document is told by its id and its text, so that another text with the
    same id stays if it is in no group, and rows that repeat both leave one.
    Null ids come last; without any other id, equal fingerprints are a group.
    """
    rows = simhash.near_duplicates(docs).withColumn(
        "group", F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("f"), "fingerprint")))
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    counted = materialize(rows.groupBy("group", document.alias("document")).agg(F.count(F.lit(1)).alias("n")))
    stays = counted.groupBy("group").agg(F.min("document").alias("stays"))
    goes = counted.join(stays, "group").where("document <> stays").select("document.doc_id", "document.content")
    again = counted.join(stays, "group").where("document = stays and n > 1").select("document.doc_id", "document.content")
    same = F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.xxhash64("d.text") == F.col("o.content"))
    single = docs.alias("d").join(goes.unionByName(again).alias("o"), same, "left_anti")
    if again.isEmpty():
        return single.select(*docs.columns)
    repeated = docs.alias("d").join(again.alias("o"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources: documents repeated or left out as their source's target asks."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    # After the other stages an executor has less memory to spare than for this one alone: blocks are
    # smaller, and decoding starts from stored ids, so that its workers don't run beside those that encode.
    ids = publish(byte_bpe.encode_documents(docs, ranks, block_words=1_600_000), "corpus/token-ids")
    coded = byte_bpe.decode_documents(ids, ranks)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))
