"""SimHash near-duplicates, found through vantage-point trees.

A fingerprint has a bit set where over half of the document's shingle hashes
have it. Fingerprints at most ``max_bits`` apart are linked, and documents
connected by links form one group.

The search runs on a forest of vantage-point trees. Each tree measures
Hamming distance on its own band of the 64 bits, and has a radius. The radii
are such that ``max_bits`` differences can't exceed all of them at once, so
each linked pair is within the radius of at least one tree. Every node has a
vantage point of its own, and sends a fingerprint to the branch of its
distance to that point. By the triangle inequality, a partner lies on a
branch whose distance differs by no more than the radius; as each differing
bit moves a distance by one, all distances on the way down differ by even
numbers or all by odd ones. Other branches are pruned, and a fingerprint near
a branch's boundary also visits the shards across it. In each shard,
distances over all 64 bits give exact pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.components import connected_components
from lapak.llm.memory import release
from lapak.session import materialize


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    set_bits = np.zeros(64, np.int64)
    while digests := b"".join([xxhash.xxh64_digest(part, seed) for part in itertools.islice(shingles, 65_536)]):
        set_bits += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(0, np.uint32)
    return int.from_bytes(np.packbits(2 * set_bits > len(words) - size + 1).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, content, bits) of every document: a hash of its text, and the fingerprint, both as signed longs."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "content", "bits"])
        release()

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text").mapInArrow(
        sign, "doc_id long, content long, bits long")


def trees(max_bits: int, bands: int) -> list[tuple[int, int]]:
    """(mask, radius) of each tree: pairs within ``max_bits`` are within the radius on at least one mask."""
    edges = [64 * i // bands for i in range(bands + 1)]
    # A pair that every tree misses differs by radius + 1 bits in each band: max_bits + 1 together.
    radii = [(max_bits + 1 + i) // bands - 1 for i in range(bands)]
    return [((1 << high) - (1 << low), radius) for (low, high), radius in zip(itertools.pairwise(edges), radii) if radius >= 0]


def visits(radius: int, depth: int) -> list[tuple[int, ...]]:
    """How far from its own branch a fingerprint goes at each level, once per shard that it visits.

    The first step aside leads to a farther branch, so that one of two
    partners visits the other.
    """
    return [steps for steps in itertools.product(range(-radius, radius + 1), repeat=depth)
            if steps >= (0,) * depth and len({step % 2 for step in steps}) == 1]


def vantage_points(nodes: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit point for each node number (the mixing function of SplitMix64)."""
    mixed = nodes + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def shards(prints: DataFrame, max_bits: int, bands: int, depth: int) -> DataFrame:
    """Each fingerprint once per shard that it belongs to or visits: node, bits, shard (a leaf's number)."""
    forest = [(tree, mask, steps) for tree, (mask, radius) in enumerate(trees(max_bits, bands))
              for steps in visits(radius, depth)]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for tree, mask, steps in forest:
                at, exists = np.full(len(bits), tree, np.uint64), np.ones(len(bits), bool)
                for step in steps:
                    points = vantage_points(at)
                    branch = np.bitwise_count((bits ^ points) & np.uint64(mask)).astype(np.int64) + step
                    exists &= (branch >= 0) & (branch <= mask.bit_count())
                    at = points + branch.view(np.uint64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.view(np.int64))],
                                                 ["node", "bits", "shard"]).filter(pa.array(exists))

    return prints.select("node", "bits").mapInArrow(descend, "node long, bits long, shard long")


def close_groups(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first member of its group within the array.

    Takes rows in blocks, so memory stays in proportion to their number, and
    lists no pairs: whatever is near a group joins it and is not looked at
    again.
    """
    near = lambda rows, among: np.bitwise_count(rows[:, None] ^ among[None, :]) <= max_bits
    group, step = np.arange(len(bits)), max(1, 500_000 // max(1, len(bits)))
    paired = np.zeros(len(bits), bool)
    for i in range(0, len(bits), step):
        # Each two are compared once: a block of rows with itself and with the rows behind it.
        close = near(bits[i: i + step], bits[i:])
        paired[i: i + step] |= np.count_nonzero(close, axis=1) > 1
        paired[i + step:] |= close[:, step:].any(0)
    left = np.flatnonzero(paired)
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            reached = near(bits[front[:step]], bits[left]).any(0)
            front, left = np.concatenate((front[step:], left[reached])), left[~reached]
            group[front] = first
    return group


def _links(members: DataFrame, max_bits: int, most: int) -> DataFrame:
    """(a, b): each fingerprint with another one of its group, shard by shard.

    A shard of over ``most`` fingerprints is split into parts, and each two
    parts are compared in a task of their own.
    """
    sizes = members.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = members.join(sizes, "shard").withColumn("own", own).select(
        "node", "bits", "shard", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.array(F.least("own", other), F.greatest("own", other)))).alias("tile"))

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        group = close_groups(table.column("bits").to_numpy().view(np.uint64), max_bits)
        linked = group != np.arange(len(group))
        return pa.table({"a": nodes[linked], "b": nodes[group[linked]]})

    return tiles.groupBy("shard", "tile").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4, bands: int | None = None,
                    shard_rows: int = 8_000) -> DataFrame:
    """The group of each document: doc_id, fingerprint (16 hex digits), component_id, and content (xxhash64 of the text).

    component_id is the smallest doc_id that links lead to. A null or blank
    text has the fingerprint 0 and is linked like any other. Rows with a null
    doc_id get a fingerprint and the group's id, but name no group: alone,
    theirs is null. Repeated rows come back as often as they came; an empty
    table gives no rows. ``bands`` is the number of trees
    (``max_bits`` unless given); the result is the same for any number. Trees
    grow deeper with the table, so that shards keep to about ``shard_rows``.
    """
    bands = bands or max(1, max_bits)
    prints = materialize(fingerprints(documents, shingle))
    # Exact copies are one node, named by their smallest id.
    named = materialize(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    # About a seventh of the fingerprints share their distance to a vantage point.
    depth = max(1, math.ceil(math.log(max(1, named.count() / shard_rows), 7)))
    found = connected_components(_links(shards(named, max_bits, bands, depth), max_bits, 4 * shard_rows))
    groups = named.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "content")
