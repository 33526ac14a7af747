"""Spelling variants: words one letter apart, found through pairs of trie nodes.

All words stand in a trie, read from the front, and in another one, read from
the back. A node's number follows from its parent's number and its letter, so
every task numbers the nodes of its own words, and no trie is ever held whole.
Each place in a word gives two pairs of nodes: what lies before and behind the
place, and what lies before and behind the letter there. Words that differ by
one replaced letter share a pair of the second kind; with a letter inserted, a
pair of the second kind equals the other word's of the first. A join of these
integer pairs finds all such words and, as a pair fits no more words than
there are letters, few others. The words found are then compared themselves,
which makes the result exact should two nodes ever share a number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.memory import release
from lapak.session import materialize, publish

#: A prime below 2^61: node numbers are remainders of it.
_PRIME = (1 << 61) - 1
_BASES = 0x1B873593CC9E2D51 % _PRIME, 0x2545F4914F6CDD1D % _PRIME
#: Runs of Latin letters, accented ones included, once A-Z are in lower case.
_letters = re.compile("[a-zÀ-ÿ]+").findall


def word_counts(documents: DataFrame, most: int = 300_000) -> DataFrame:
    """(word, n) over all texts; each task adds up its own counts, ``most`` distinct words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                # On bytes, lower() leaves accented letters alone.
                seen.update(_letters((text or "").encode().lower().decode()))
                if len(seen) > most:
                    yield rows()
                    seen.clear()
        yield rows()
        release()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def nodes(word: str, base: int) -> list[int]:
    """The numbers of the trie nodes on a word's way, from the root."""
    return list(accumulate(map(ord, word), lambda node, letter: (node * base + letter) % _PRIME, initial=1))


def node_pairs(words: DataFrame) -> DataFrame:
    """(before, behind, id, skips) for each place of each word; ``skips`` tells whether a letter lies between."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, behind, ids, skips = [], [], [], []
            for number, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
                front, back = nodes(word, _BASES[0]), nodes(word[::-1], _BASES[1])[::-1]
                before += front + front[:-1]
                behind += back + back[1:]
                ids += [number] * (2 * len(word) + 1)
                skips += [False] * (len(word) + 1) + [True] * len(word)
            yield pa.RecordBatch.from_arrays([pa.array(before, pa.int64()), pa.array(behind, pa.int64()),
                                              pa.array(ids, pa.int64()), pa.array(skips, pa.bool_())],
                                             ["before", "behind", "id", "skips"])

    return words.select("id", "word").mapInArrow(pairs, "before long, behind long, id long, skips boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(id, near_id) for all words, each with a number of its own, that differ by one inserted, deleted or replaced letter."""
    places = publish(node_pairs(words), "trie_node_pairs")
    skipped = places.where("skips").select("before", "behind", "id")
    other = places.select("before", "behind", F.col("id").alias("near_id"), F.col("skips").alias("replaces"))
    found = skipped.join(other, ["before", "behind"]).where("id <> near_id")
    # A replacement is found from both sides, an insertion from the longer word only.
    both = found.select(F.explode(F.when(F.col("replaces"), F.array(F.struct("id", "near_id"))).otherwise(F.array(
        F.struct("id", "near_id"), F.struct(F.col("near_id").alias("id"), F.col("id").alias("near_id"))))).alias("of"))
    pairs = both.select("of.*").distinct()
    spelt = words.select("id", "word")
    return pairs.join(spelt, "id").join(spelt.toDF("near_id", "near"), "near_id").where(
        F.levenshtein("word", "near", 1) == 1).select("id", "near_id")


def _roots(words: DataFrame) -> DataFrame:
    """(word, root): each word with the last one that its forms lead to.

    Every round doubles the steps taken. As a form is at least twice as
    frequent as its word, ways are short: a few rounds end them all.
    """
    roots = materialize(words.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        onward = roots.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_variants(documents: DataFrame, least: int = 3, shortest: int = 5, ratio: int = 2) -> DataFrame:
    """Every word of ``documents`` with its near words and the more frequent form it is probably meant to be.

    Reads ``text``. Words are runs of Latin letters with A-Z in lower case,
    ``shortest`` letters long and found ``least`` times or more. Near words
    differ by one inserted, deleted or replaced letter. A word's form is its
    most frequent near word (ties: the first by code points) if that occurs
    at least ``ratio`` times as often; ratios above 1 rule out circles.

    Returns word, form, root (where the forms lead in the end; the word itself
    if it has none), n, n_near and form_n. A null text has no words. Repeated
    rows count as often as they come; an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = word_counts(documents).where((F.col("n") >= least) & (F.char_length("word") >= shortest))
    words = publish(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    others = words.select(F.col("id").alias("near_id"), F.struct((-F.col("n")).alias("rank"), "word").alias("other"))
    near = near_words(words).join(others, "near_id").groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = materialize(words.join(near, "id", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")))
    return formed.join(_roots(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
