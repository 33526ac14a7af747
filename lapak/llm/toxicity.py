"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are whole words. Each gets its log-odds of standing in a toxic rather
than a clean document, smoothed by a Dirichlet prior with the corpus's own
frequencies and drawn towards zero by its uncertainty: words that clean texts
prefer count against a passage, words that say nothing by a little. As
languages build new words from known ones, stems are scored too, by the number
of different words that they begin: a stem with many toxic words speaks for
words never seen, while one that belongs to a single word doesn't.

One pass over a text then finds all segments with the highest sums around them. How high
a clean text's best segment gets by chance follows an extreme-value
distribution that depends on the text's length; both its parameters are fitted on
clean training documents, and turn a segment's sum into the number of
equally good ones that chance would bring. A logistic curve, fitted on the
training documents, turns the best segment's number into a score from 0 to 1.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.session import materialize

#: Letters of a word's beginnings that count as its stems.
STEMS = (7, 6, 5, 4)
_NOT_LETTERS = bytes(b if b >= 0x80 or chr(b) in string.ascii_letters else 0x20 for b in range(256))


def words(text: str | None) -> list[str]:
    """The text's words in lower case, without ASCII marks and digits."""
    return (text or "").lower().encode().translate(_NOT_LETTERS).decode().split()


def segments(scores: list[float], least: int = 1) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (sum, first, last) of a sequence, in linear time.

    The result holds the highest segment, the highest ones of what lies left
    and right of it, and so on, in order of place; those with fewer than
    ``least`` positive places are left out. Each candidate keeps the running
    sums before and after it. A new one is joined with the nearest candidate
    that began at a lower sum, unless that one ended as high.
    """
    sums = list(accumulate(scores, initial=0.0))
    # Per candidate: sum before, sum after, its first and last positive place, and the nearest earlier one that began lower.
    found: list[tuple[float, float, int, int, int]] = []
    places = [at for at, score in enumerate(scores) if score > 0]
    for last, at in enumerate(places):
        low, total, first = sums[at], sums[at + 1], last
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= total:
                break
            low, _, first, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((low, total, first, last, lower))
    return [(high - low, places[first], places[last]) for low, high, first, last, _ in found if last - first + 1 >= least]


class _Scores(dict):
    """The scores of words met so far; a new one is looked up among the model's words and stems."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known = [self.model.words.get(word), *(self.model.stems.get(word[:n]) for n in STEMS if len(word) >= n)]
        # The best-founded score counts.
        score = max((s for s in known if s is not None), key=abs, default=self.model.drift)
        if len(self) < 1_000_000:
            self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Scores of words and stems, the extreme-value parameters and the final curve."""

    words: dict[str, float]
    stems: dict[str, float]
    drift: float = -0.05
    decay: float = 1.0
    rate: float = 1e-4
    slope: float = 1.0
    shift: float = 0.0

    def passages(self, scores: list[float]) -> list[tuple[float, int, int]]:
        """Segments with two toxic words or more; a single one makes no passage."""
        return segments(scores, 2)

    def surprise(self, best: float, n: int) -> float:
        """Minus the logarithm of how many segments as good chance brings in ``n`` words."""
        return self.decay * best - math.log(self.rate * max(1, n))


def token_scores(counts: DataFrame, prior: float = 0.1, significance: float = 2.0) -> dict[str, float]:
    """Log-odds of toxic against clean use per token, from its counts in both: token, clean, toxic.

    A token's log-odds are drawn towards zero by ``significance`` standard
    errors if they are positive, by one if negative; those that get there are
    left out.
    """
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return {}
    # The prior holds the corpus's own frequencies and weighs as much as this share of it.
    pseudo = F.lit(prior) * (F.col("clean") + F.col("toxic"))

    def log_odds(y: str, n: float) -> Column:
        return F.log((F.col(y) + pseudo) / (n + prior * (n_clean + n_toxic) - F.col(y) - pseudo))

    spread = F.sqrt(1 / (F.col("toxic") + pseudo) + 1 / (F.col("clean") + pseudo))
    odds = counts.select("token", (log_odds("toxic", n_toxic) - log_odds("clean", n_clean)).alias("odds"), spread.alias("spread"))
    sure = F.when(F.col("odds") > 0, F.greatest(F.lit(0.0), F.col("odds") - significance * F.col("spread"))).otherwise(
        F.least(F.lit(0.0), F.col("odds") + F.col("spread")))
    return {row.token: row.score for row in odds.select("token", sure.alias("score")).where("score <> 0").collect()}


def word_counts(labelled: DataFrame) -> DataFrame:
    """(token, clean, toxic): in how many documents of either kind a word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(set(words(text)))
            if sum(map(len, seen)) > 300_000:
                yield _count_rows(seen)
                seen = Counter(), Counter()
        yield _count_rows(seen)

    return labelled.mapInArrow(count, "token string, clean long, toxic long").groupBy("token").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def stem_counts(counts: DataFrame) -> DataFrame:
    """(token, clean, toxic) of stems: how many different words they begin, each split by its own documents."""
    share = F.col("toxic") / (F.col("clean") + F.col("toxic"))
    stems = F.explode(F.array_compact(F.array(*(F.when(F.length("token") >= n, F.substring("token", 1, n)) for n in STEMS))))
    return counts.select(stems.alias("token"), share.alias("share")).groupBy("token").agg(
        F.sum(1 - F.col("share")).alias("clean"), F.sum("share").alias("toxic"))


def _count_rows(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
    clean, toxic = seen
    found = list(clean.keys() | toxic.keys())
    return pa.RecordBatch.from_arrays([
        pa.array(found, pa.string()), pa.array([clean[w] for w in found], pa.int64()),
        pa.array([toxic[w] for w in found], pa.int64())], ["token", "clean", "toxic"])


def fit_decay(clean: DataFrame, model: ToxicityModel) -> float:
    """How fast high sums get rare in clean texts: the rate at which their words' scores balance out.

    That is the positive root of E[exp(rate * score)] = 1 over all words of
    ``clean``. Scores are counted in steps of a tenth.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, seen = _Scores(model), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(map(scores.__getitem__, words(text)))
        steps = Counter()
        for score, n in seen.items():
            steps[score if score == model.drift else round(score, 1)] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(steps), pa.float64()), pa.array(list(steps.values()), pa.int64())],
                                         ["score", "n"])

    found = clean.select("text").mapInArrow(count, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    score, share = found["score"].to_numpy(float), found["n"].to_numpy(float)
    if not len(score) or score.max() <= 0 or score @ share >= 0:
        return 1.0
    share = share / share.sum()
    low, high = 0.0, 1.0
    while share @ np.exp(high * score) < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * score) < 1 else (low, middle)
    return low


def _best(documents: DataFrame, model: ToxicityModel, label: str | None = None) -> DataFrame:
    """Each document's best passage: doc_id, best, n, passages [(first, last, surprise)] of those that stand out."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                values = list(map(scores.__getitem__, words(text)))
                found = model.passages(values)
                best = max((s for s, _, _ in found), default=0.0)
                rows.append((best, len(values), [
                    {"first_word": a, "last_word": b, "surprise": x} for s, a, b in found
                    if (x := model.surprise(s, len(values))) > 0]))
            best, n, passages = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array(best, pa.float64()), pa.array(n, pa.int64()), pa.array(passages, _PASSAGES)],
                ["key", "best", "n", "passages"])

    return documents.select(F.col(label or "doc_id").cast("long").alias("key"), "text").mapInArrow(
        scan, "key long, best double, n long, "
              "passages array<struct<first_word: long, last_word: long, surprise: double>>")


_PASSAGES = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("surprise", pa.float64())]))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a slight pull to zero."""
    design, beta = np.stack((x, np.ones_like(x)), 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 0.01 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def train(labelled: DataFrame, sample: int = 500_000, **settings) -> ToxicityModel:
    """A model from the rows of ``labelled`` (text, toxic: 0 or 1); other labels and null ones are left out.

    It learns from about ``sample`` rows at most, picked by their text, which
    also bounds the number of words that it holds. Without documents of both
    kinds the model has no words and scores every text alike.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = sample / max(sample, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    counts = materialize(word_counts(labelled))
    model = ToxicityModel(token_scores(counts, **settings), token_scores(stem_counts(counts), **settings))
    model.decay = fit_decay(labelled.where("toxic = 0"), model)
    # Sums are counted in steps of a tenth and lengths by their logarithm: the table stays small for any corpus.
    found = _best(labelled, model, "toxic").groupBy(
        "key", F.round("best", 1).alias("best"), F.round(F.log(F.greatest("n", F.lit(1))), 1).alias("log_n")).count().toPandas()
    if found.empty:
        return model
    clean = found[found["key"] == 0]
    lengths = np.exp(clean["log_n"])
    chance = float((clean["count"] * lengths * np.exp(-model.decay * clean["best"])).sum())
    model.rate = max(1.0, float(clean["count"][clean["best"] > 0].sum())) / max(1.0, chance)
    chance_log = found["log_n"] + math.log(model.rate)
    surprise = np.where(found["best"] > 0, model.decay * found["best"] - chance_log, np.minimum(0, -chance_log))
    toxic, count = found["key"].to_numpy(float), found["count"].to_numpy(float)
    # Both kinds weigh the same, however rare toxic documents are.
    share = (toxic @ count) / count.sum()
    weight = count * np.where(toxic, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    model.slope, model.shift = fit_logistic(surprise, toxic, weight)
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of every row of ``documents``.

    Reads ``doc_id`` and ``text``. ``passages`` lists the segments that chance
    would bring less than once, by the numbers of their first and last word.
    A null text counts as empty: no passages, and the score of a text without
    toxic words. Repeated rows are scored one by one; an empty table gives no
    rows.
    """
    chance = F.log(F.lit(model.rate) * F.greatest("n", F.lit(1)))
    # A text without a passage is never a surprise, however short.
    surprise = F.when(F.col("best") > 0, F.lit(model.decay) * F.col("best") - chance).otherwise(F.least(F.lit(0.0), -chance))
    return _best(documents, model).select(
        F.col("key").alias("doc_id"), (1 / (1 + F.exp(-(F.lit(model.slope) * surprise + F.lit(model.shift))))).alias("score"),
        "passages")
