"""Exact copies, spelling variants and collocations on made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapak.llm import collocations, exact_dedup, spelling
from tests.llm.test_text_operators import ODD, documents


# ------------------------------------------------------------------ exact duplicates

def first_of_equal_texts(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """(doc_id, keep_id, group_size, text_sha256) of every row, by comparing whole texts."""
    groups: dict[str, list] = {}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, plain):
        groups.setdefault(text, []).append(doc_id)
    return [(doc_id, min((i for i in groups[text] if i is not None), default=None), len(groups[text]),
             hashlib.sha256(text.encode()).hexdigest()) for (doc_id, _), text in zip(rows, plain)]


@pytest.mark.parametrize("content_hash", [None, lambda text: F.substring(F.md5(text), 1, 1).cast("binary")])
def test_one_of_each_group_of_equal_texts_stays(spark, content_hash):
    """With a hash of 16 values, nearly all different texts collide."""
    rng = np.random.default_rng(1)
    rows = [(int(i), f"text  {rng.integers(60)}" if i % 3 else "one text in three") for i in rng.permutation(400)]
    rows += [(1000 + i, text) for i, text in enumerate(ODD)] + [(7, "twice"), (7, "twice"), (None, "no id"), (None, "no id"),
                                                               (None, "one id"), (2000, "one id"), (1, "one\ttext in\n\nthree")]
    data = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("hash", F.lit(1))
    found = exact_dedup.duplicate_groups(data, *([content_hash] if content_hash else [])).collect()
    order = lambda row: tuple((x is None, x) for x in row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=order) == sorted(
        first_of_equal_texts(rows), key=order)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.duplicate_groups(data.where("doc_id < 0")).count() == 0


# ------------------------------------------------------------------ spelling variants

def one_apart(a: str, b: str) -> bool:
    """Whether some letter of the longer word can go, or be replaced, to give the other one."""
    if len(a) < len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + 1:] == (b if len(a) > len(b) else b[:i] + b[i + 1:]) for i in range(len(a)))


def variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") for w in [w.translate(lower)])
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_match_brute_force(spark):
    rng = np.random.default_rng(2)
    stems = ["".join(rng.choice(list("abé"), rng.integers(4, 8))) for _ in range(60)] + ["aaaaa", "aaaaaa", "ÉCOLE", "école"]
    weights = 1 / np.arange(1, len(stems) + 1) ** 1.2
    texts = [" ".join(rng.choice(stems, 80, p=weights / weights.sum())) for _ in range(40)]
    texts += [*ODD, "x" * 20_000 + " " + "x" * 19_999, "x" * 20_000 + "." + "x" * 20_000 + "\n" + "x" * 19_999 + "1" + "x" * 19_999]
    found = spelling.group_variants(documents(spark, texts)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == variants(texts)
    assert any(r.root not in (r.word, r.form) for r in found)
    assert spelling.group_variants(documents(spark, [])).count() == 0


# ------------------------------------------------------------------ collocations

def phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    total, counts = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    good = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    out = []
    for (lang, *words), a in good.items():
        around = [p for p, b in good.items() if p[0] == lang and len(p) > len(words) + 1 and b >= a]
        if any(words == list(p[i:i + len(words)]) for p in around for i in range(1, len(p))):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r, total[lang]))
    ranked = []
    for lang in total:
        for rank, (_, score, a, phrase, l, r, n) in enumerate(sorted(x for x in out if x[0] == lang)[:top], 1):
            ranked.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(ranked)


def test_collocations_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["The", "mill", "été", "a\x00b", "wheel", "\x1c", "Éa", "road", "x\xa0y", "don't"]
    odds = 1 / np.arange(1, 11)
    rows = []
    for i in range(300):
        text = [str(w) for w in rng.choice(words, 30, p=odds / odds.sum())]
        text[5:5] = ["New", "York", "City", "Hall", "steps", "now"] if i % 3 else ["New", "York", "mill"]
        text.insert(int(rng.integers(30)), str(rng.choice([".", "\n", ",\t", "?!"])))
        rows.append((["en", "de", None, "und"][i % 4], " ".join(text)))
    rows += [("en", text) for text in ODD]
    data = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash"))
    for block_words, bucket_pairs in ((500, 1_000), (3_000_000, 2_000_000)):
        found = collocations.mine_collocations(data, least=20, top=30, block_words=block_words, bucket_pairs=bucket_pairs)
        assert sorted(tuple(r) for r in found.collect()) == phrases(rows, 20, 30)
    assert collocations.mine_collocations(data.where("n = ''")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(4)
    first, second = (np.minimum(rng.zipf(1.3, 20_000) - 1, 2**31 - 1) for _ in range(2))
    want = Counter(zip(first.tolist(), second.tolist()))
    for side in (4, 64, 1024):
        keys, counts = collocations.count_pairs(first, second, side)
        assert {(k >> 32, k & 0xFFFFFFFF): n for k, n in zip(keys.tolist(), counts.tolist())} == want
        assert len(keys) == len(want)
