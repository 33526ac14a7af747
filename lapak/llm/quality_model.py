"""Text quality by a small byte-level convolutional network.

The network reads UTF-8 bytes. A byte that continues a repetition of what
stood up to 32 bytes before is a symbol of its own, so filters can also see
looping text. Learned filters slide over overlapping chunks of the whole
document; of each filter the highest response counts, and these are combined
into one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.memory import release

CHUNK, STEP, LOOP = 16, 8, 32
_PAD = 512


def symbols(text: str | None) -> np.ndarray:
    """The text's bytes, plus 256 where the last four bytes also stood up to LOOP bytes before; padded to whole chunks."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    out = np.full((n - 1) * STEP + CHUNK, _PAD, np.int16)
    out[: len(data)] = data
    if len(data) > 4:
        wide = data.astype(np.uint32)
        four = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        loops = np.zeros(len(four), bool)
        for lag in range(1, min(LOOP, len(four) - 1) + 1):
            loops[lag:] |= four[lag:] == four[:-lag]
        out[3: len(data)][loops] += 256
    return out


@dataclass
class Network:
    """filters: (place in the chunk, symbol, filter); weights and bias combine the pooled responses."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest response per filter, and where its chunk starts in the joined texts."""
        joined = np.concatenate(texts)
        counts = np.array([(len(text) - CHUNK) // STEP + 1 for text in texts])
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))
        offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts])[:-1]))
        starts = np.repeat(offsets - first * STEP, counts) + np.arange(counts.sum()) * STEP
        response = np.zeros((len(starts), self.filters.shape[2]), np.float32)
        for place in range(CHUNK):
            response += self.filters[place].take(joined[starts + place], axis=0)
        best = np.maximum.reduceat(response, first)
        return best, (joined, starts, response, first)

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.tanh(best) @ self.weights + self.bias, -30, 30)))

    def score(self, texts: list[str | None], most_bytes: int = 1 << 20) -> np.ndarray:
        """The probability of each text, computed for about ``most_bytes`` bytes at a time."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(symbols(text))
            size += len(some[-1])
            if size >= most_bytes:
                out.append(self.probability(self.pooled(some)[0]))
                some, size = [], 0
        if some:
            out.append(self.probability(self.pooled(some)[0]))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[str], labels: np.ndarray, filters: int = 8, epochs: int = 12, batch: int = 32, rate: float = 0.02,
        seed: int = 3) -> Network:
    """Train by Adam on the logistic loss; both labels weigh the same in total."""
    draw = np.random.default_rng(seed)
    net = Network(draw.normal(0, 0.05, (CHUNK, _PAD + 1, filters)).astype(np.float32),
                  draw.choice([-1.0, 1.0], filters), 0.0)
    net.filters[:, _PAD] = 0
    inputs = [symbols(text) for text in texts]
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean())
    moments = [[np.zeros_like(net.filters), np.zeros_like(net.filters)], [np.zeros(filters + 1), np.zeros(filters + 1)]]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(inputs))
        for at in range(0, len(order), batch):
            some = order[at: at + batch]
            best, (joined, starts, response, first) = net.pooled([inputs[i] for i in some])
            error = (net.probability(best) - labels[some]) * 0.5 / share[some] / len(some)
            squashed = np.tanh(best)
            # Only the chunk with the highest response passes its gradient on.
            slope = error[:, None] * net.weights * (1 - squashed**2)
            gradient = np.zeros_like(net.filters)
            ends = np.append(first[1:], len(response))
            for row, (a, b) in enumerate(zip(first, ends)):
                top = starts[a + response[a:b].argmax(0)]
                for place in range(CHUNK):
                    np.add.at(gradient[place], (joined[top + place], np.arange(filters)), slope[row])
            gradient[:, _PAD] = 0
            step += 1
            outer = np.append(error @ squashed, error.sum())
            changes = []
            for (mean, square), g in zip(moments, (gradient, outer)):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                changes.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            net.filters -= changes[0].astype(np.float32)
            net.weights = net.weights - changes[1][:-1]
            net.bias -= float(changes[1][-1])
    return net


def train(documents: DataFrame, labels: DataFrame, per_label: int = 500, max_bytes: int = 50_000) -> Network:
    """A network fitted on a bounded sample of labelled documents.

    ``labels`` has doc_id and quality (0 or 1). Of each label the
    ``per_label`` documents of at most ``max_bytes`` bytes that come first in
    a fixed shuffle are used. Without documents of both labels the network
    gives every text the same score.
    """
    # Ids are drawn on narrow rows; only the drawn documents' texts travel.
    short = documents.where(F.octet_length("text") <= max_bytes).select("doc_id")
    known = labels.where("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).join(
        short, "doc_id", "left_semi")
    place = F.xxhash64(F.lit(7), "doc_id")
    drawn = known.where("quality = 0").orderBy(place).limit(per_label).unionByName(
        known.where("quality = 1").orderBy(place).limit(per_label))
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    if rows["quality"].nunique() < 2:
        return Network(np.zeros((CHUNK, _PAD + 1, 1), np.float32), np.zeros(1), 0.0)
    return fit(rows["text"].tolist(), rows["quality"].to_numpy())


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with their quality: ``document`` (a struct of all columns, so that no name can clash) and score.

    Reads ``text``; null counts as empty, and gets the score of a chunk
    without bytes. Repeated rows are scored one by one; an empty table gives
    no rows.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = pd.Series(network.score(texts.tolist()))
        release()
        return scores

    return documents.select(F.struct(*documents.columns).alias("document"), score("text").alias("score"))
