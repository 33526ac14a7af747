"""Text operators on small made-up rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapak.llm import (byte_bpe, components, html_text, line_dedup, mixing, neighbours, quality_model, quality_rules,
                       simhash, token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = ("The old mill stands by the river where the road bends north. Its wheel has not turned since the flood, and "
         "children from the village fish from the broken wall. In spring the miller's garden still blooms, though nobody "
         "tends it, and walkers stop there to eat their bread and look at the water going by below them.")
#: Texts that break careless code: null, empty, blank, odd white space, marks, very long, repeated.
ODD = [None, "", " \n\t ", "word", "a b　c \x1c d", "é" * 5000, "\n\n\n", PROSE, PROSE, "x " * 30_000, "🙂 don't\r\nstop  "]


def documents(spark, texts, **columns):
    """Documents with columns whose names clash with those of the operators."""
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "en", 1, "copies") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score int, document string")


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]] for row in df.collect()}


# ------------------------------------------------------------------ quality rules

def test_base_measures_match_their_definitions(spark):
    texts = [*ODD, "a b c\na b c\nd # $ |", "a b c a b c a b c", "x y\n\nx y\nz"]
    found = by_id(quality_rules.clean_documents(documents(spark, texts)), "n_words", "word_chars", "n_symbols",
                  "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = (text or "").split("\n")
        doubles = sum(bool(WORD.search(line)) and line in lines[:j] for j, line in enumerate(lines))
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubles, len(repeated))


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    nav = "Home | News | Sport | Weather | Travel | Shop"
    texts = [PROSE + "\n" + nav, PROSE, "\n".join([nav] * 1 + [f"{w}*** more### and%%% so$$$" for w in PROSE.split()]),
             PROSE + "\nAll rights reserved."]
    rows = by_id(quality_rules.clean_documents(documents(spark, texts)), "text", "kept")
    assert rows[0] == (PROSE, True) and rows[1] == (PROSE, True) and rows[3] == (PROSE, True)
    assert rows[2] == ("", False)


# ------------------------------------------------------------------ SimHash

def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in ODD:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text():
    """More shingles than are hashed at once, and white space other than blanks."""
    text = "Again and\x0bagain \n" * 30_000 + "the end"
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_close_groups_across_blocks():
    """Partners are found within a block of rows and in any later one; an empty array has no groups."""
    bits = np.random.default_rng(5).integers(0, 2**64, 3_000, dtype=np.uint64)
    for first, other in ((0, 2_999), (10, 11), (10, 1_700), (500, 501), (1_000, 2_000)):
        bits[other] = bits[first] ^ np.uint64(0b1011)
    want = np.arange(3_000)
    want[[2_999, 11, 1_700, 501, 2_000]] = 0, 10, 10, 500, 1_000
    assert simhash.close_groups(bits, 4).tolist() == want.tolist()
    assert simhash.close_groups(bits[:0], 4).tolist() == []


@pytest.mark.parametrize("bands", [5, 4, 3, 1])
def test_vantage_point_search_finds_every_linked_pair(spark, bands):
    """Chains and clusters of fingerprints around random ones, for trees with and without boundary visits."""
    rng = np.random.default_rng(1)
    prints = list(rng.integers(0, 2**64, 150, dtype=np.uint64))
    for _ in range(250):
        near = int(prints[rng.integers(len(prints))])
        for bit in rng.choice(64, rng.integers(1, 7), replace=False):
            near ^= 1 << int(bit)
        prints.append(np.uint64(near))
    prints = np.unique(np.array(prints, np.uint64))
    group = list(range(len(prints)))
    for _ in group:
        for i, bits in enumerate(prints):
            low = min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ bits) <= 4))
            group[i] = min(group[i], low)
    named = spark.createDataFrame([(i, int(b)) for i, b in enumerate(prints.view(np.int64))], "node long, bits long")
    links = simhash._links(simhash.shards(named, 4, bands, 2), 4, 60)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_of_odd_documents(spark):
    found = by_id(simhash.near_duplicates(documents(spark, ODD)), "fingerprint", "component_id")
    assert found[0] == found[1] == found[2] == ("0" * 16, 0)
    assert found[7] == found[8] and found[8][1] == 7
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


# ------------------------------------------------------------------ web pages

def test_main_text_without_what_surrounds_it(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy two, pay for one, only today in our shop.</div><article><h1>A   title</h1>
      <p>First <b>bold</b>ly said &amp; done.<br>Next line.<p>Unclosed &#233; paragraph.</p><script>var x="</p>";</script>
      <form>Your name <input></form><section class="comments"><p>I like this very much, thank you all.</p></section></article>
      <footer>Footer text</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article><p>Cut off <a hre"), (5, "u", "<p>3 < 4")]
    found = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A title First boldly said & done. Next line. Unclosed é paragraph."
    assert found[2] == found[3] == "" and found[4] == "Cut off"


ARTICLE = "<h1>Ferry</h1><p>The new ferry carries forty cars and crosses the sound in twenty minutes, even in winter.</p>"
FERRY = "Ferry The new ferry carries forty cars and crosses the sound in twenty minutes, even in winter."


def main_text(tree, page: str) -> str:
    found = html_text.blocks(page)
    return " ".join(b.text for b, good in zip(found, html_text.decide(tree, html_text.features(found))) if good)


def test_articles_survive_names_and_odd_markup():
    """Telling names on an article or around it, drawings, custom elements and stray quotes take nothing away."""
    tree = html_text.train()
    for page in (f'<body class="has-sidebar"><article class="comments-open">{ARTICLE}</article></body>',
                 f'<div class="has-sidebar"><article>{ARTICLE}</article><div class="sidebar">Other things to read today</div></div>',
                 f"<svg/><article>{ARTICLE}</article>", f"<select-box><article>{ARTICLE}</article></select-box>",
                 f"<select-box></select-box><article>{ARTICLE}</article>", f'<article><p class="a"">{ARTICLE}</article>',
                 f'<article>{ARTICLE}<article class="comment">I like it very much, thank you all.</article></article>',
                 f"<article>{ARTICLE}", f"<object><article>{ARTICLE}</article>"):
        assert main_text(tree, page) == FERRY, page
    assert main_text(tree, "<article><p title=it's>One two.</p><p>It's three.</p></article>") == "One two. It's three."


def test_neighbours_tell_the_text_of_pages_without_names():
    """No article tags and no telling names: short blocks among links go, those among prose stay."""
    prose = ["Rain fell on the hills for eleven days, and the lower road was under water by the end of the week.",
             "Nobody was hurt.", "Farmers moved their sheep to the upper fields, where the grass is thin but the ground stays dry."]
    page = ("<div><a href=/>Start</a></div><div><a href=/n>News</a> <a href=/w>Weather</a></div><div>"
            + "".join(f"<p>{p}</p>" for p in prose)
            + "</div><div><a href=/a>Older news</a></div><div><a href=/b>Write to us</a></div><div>Page 2</div>")
    assert main_text(html_text.train(), page) == " ".join(prose)


def test_trees_grow_the_best_split():
    """Against a search over all single splits."""
    rng = np.random.default_rng(9)
    for _ in range(50):
        rows, keep = rng.integers(0, 5, (12, 3)).astype(float), rng.random(12) < 0.5
        right = max([max(keep.sum(), 12 - keep.sum())] + [
            max(keep[low].sum(), (~keep[low]).sum()) + max(keep[~low].sum(), (~keep[~low]).sum())
            for f in range(3) for limit in range(5) for low in [rows[:, f] <= limit]])
        assert (html_text.decide(html_text.grow(rows, keep, 12), rows) == keep).sum() >= right


# ------------------------------------------------------------------ byte-level BPE and token counts

@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_matches_the_library_and_decodes_to_the_text(spark, ranks):
    texts = [*ODD, "<|endoftext|> we'll  see\n\n  it", "tab\there \x85 and there  "]
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, texts), ranks, 3), ranks)
    rows = by_id(coded, "ids", "decoded")
    for i, text in enumerate(texts):
        assert rows[i][0] == byte_bpe.encoding(ranks).encode_ordinary(text or "")
        assert bytes(rows[i][1]) == (text or "").encode()
    assert byte_bpe.encode_documents(documents(spark, []), ranks).count() == 0


def test_words_split_anywhere_give_the_same_tokens(ranks):
    encode = byte_bpe.encoding(ranks).encode_ordinary
    rng = np.random.default_rng(4)
    signs = list("ab'sD中 \t\n\r\x1c\x85\xa0   ..!1٣") + ["'ll", "  "]
    for _ in range(3000):
        text = "".join(rng.choice(signs, rng.integers(0, 30)))
        assert [i for word in byte_bpe.words_of(text) for i in encode(word)] == encode(text)


def test_many_texts_are_cut_and_encoded_at_once(ranks):
    """Words keep their texts apart, and those encoded together get the ids they get alone."""
    texts = ["a bc", None, "", " \u3000 d\u00e0 e", "\u00e0 \t", "f"]
    words, lengths = byte_bpe.cut_words(pa.array(texts).slice(1))
    assert lengths.tolist() == [0, 0, 2, 2, 1] and b"".join(words.to_pylist()).decode() == "".join(texts[2:])
    words = words.to_numpy(zero_copy_only=False)
    ids, starts, sizes = byte_bpe.encode_words(ranks, words)
    encode = byte_bpe.encoding(ranks).encode_ordinary
    assert [ids[at: at + n].tolist() for at, n in zip(starts, sizes)] == [encode(word.decode()) for word in words]


def test_token_counts_use_and_fill_the_cache(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a <|endoftext|> b"]
    library = Tokenizer.from_file(path)
    cache = str(tmp_path / "cache")
    for _ in range(2):
        found = by_id(token_counts.count_tokens(documents(spark, texts), path, cache), "n_bytes", "n_tokens")
        assert found == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(texts)}
        # Equal texts are stored once, and the second run adds nothing.
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_count_too(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = by_id(token_counts.count_tokens(documents(spark, ["", PROSE]), path, str(tmp_path / "c")), "n_tokens")
    assert found[0] == 0 and 50 < found[1] < 150


# ------------------------------------------------------------------ nearest neighbours

def test_neighbours_are_exact_when_all_buckets_are_read(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 10)).round(1)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (200, None), (201, [0.0] * 10), (202, [float("nan")] * 10), (203, [None] * 10), (204, [float("inf")] * 10)]
    stored = spark.createDataFrame(rows, "id long, vector array<double>")
    found = neighbours.nearest_neighbours(stored, stored.where("id % 20 = 0"), 5, tables=2, probes=999, bucket_rows=7)
    rows = sorted((r.query_id, r["rank"], r.id, r.distance) for r in found.collect())
    want = []
    for q in range(0, 120, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(120), distance)) if i != q][:5]
        want += [(q, rank, i, distance[i]) for rank, i in enumerate(order, 1)]
    assert [r[:3] for r in rows] == [w[:3] for w in want]
    assert np.allclose([r[3] for r in rows], [w[3] for w in want], rtol=0, atol=1e-12)


def test_small_tables_and_clusters_give_all_neighbours(spark):
    """Tables of a few vectors, and a cluster of three apart from all others."""
    rng = np.random.default_rng(5)
    for n in (1, 6, 12):
        vectors = rng.normal(size=(n, 64))
        stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
        found = neighbours.nearest_neighbours(stored, stored.where("id = 0"), 10, probes=2).collect()
        assert sorted(r.id for r in found) == list(range(1, min(n, 11))) or n == 12 and len(found) == 10
    vectors = np.vstack((rng.normal(size=(200, 16)) + 5, rng.normal(size=(3, 16)) * 0.01 - 5))
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(stored, stored.where("id = 200"), 10, tables=2, probes=1)
    want = np.argsort(((vectors - vectors[200]) ** 2).sum(1), kind="stable")[1:11]
    assert [r.id for r in sorted(found.collect(), key=lambda r: r["rank"])] == want.tolist()


def test_recall_of_hashed_search(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(stored, stored.where("id % 50 = 0")).collect()
    hits = sum(r.id in np.argsort(((vectors - vectors[r.query_id]) ** 2).sum(1))[1:11] for r in found)
    assert hits / 300 >= 0.9


# ------------------------------------------------------------------ line dedup

def without_repeats(texts: list[str | None], least: int) -> list[str | None]:
    """Every run of lines, of any length from ``least`` words, is looked up among all runs of earlier places."""
    seen, out = set(), []
    for text in texts:
        lines, again = (text or "").split("\n"), set()
        filled = [i for i, line in enumerate(lines) if WORD.search(line)]
        for a in range(len(filled)):
            run, n = (), 0
            for b in range(a, len(filled)):
                run, n = (*run, lines[filled[b]].strip(" \t\n\x0b\x0c\r")), n + len(WORD.findall(lines[filled[b]]))
                if n >= least:
                    again |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        # Blank lines between two deleted lines go with them.
        gone = {i for k in again for i in range(filled[k], filled[k + 1] if k + 1 in again else filled[k] + 1)}
        out.append(None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = np.random.default_rng(5)
    passages = ["\n".join(" ".join(rng.choice(list("abcdefgh"), rng.integers(0, 5))) for _ in range(6)) for _ in range(8)]
    texts = ["\n".join(rng.choice(passages, rng.integers(1, 5))) for _ in range(40)] + [None, "", "\n\n", "a b c\na b c\na b c"]
    found = by_id(line_dedup.drop_repeated_lines(documents(spark, texts), 6).select("document.doc_id", "text"), "text")
    assert [found[i] for i in range(len(texts))] == without_repeats(texts, 6)


def test_copies_leave_no_scrap(spark):
    """Short lines at both ends of a copy go with it, and blank lines between long ones."""
    text = "\n".join(" ".join(f"{name}{i}" for i in range(n)) for name, n in [("a", 10), ("b", 22), ("c", 93), ("d", 2)])
    long = "\n\n".join(" ".join(f"{name}{i}" for i in range(60)) for name in "ef")
    found = by_id(line_dedup.drop_repeated_lines(documents(spark, [text, text, long, f"first\n{long}\nlast"])).select(
        "document.doc_id", "text"), "text")
    assert found == {0: text, 1: "", 2: long, 3: "first\nlast"}


def test_line_dedup_keeps_rows_and_columns(spark):
    rows = documents(spark, ODD)
    cleaned = line_dedup.drop_repeated_lines(rows.unionByName(rows))
    assert cleaned.count() == 2 * len(ODD) and cleaned.select("document.*").columns == rows.columns
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


# ------------------------------------------------------------------ mixing

def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 50), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3225 words in all; weights a 3, b 1, c 2, d 3, null 1. a, d and null are full, then c.
    assert found == {"a": 200.0, None: 100.0, "d": 0.0, "b": pytest.approx(975.0), "c": pytest.approx(1950.0)}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 60, 3000)] + [None]
    rows = documents(spark, texts)
    first = by_id(mixing.mix_sources(rows).select("document.doc_id", "size", "target", "copies", "document.source"),
                  "size", "target", "copies", "source")
    assert first == by_id(mixing.mix_sources(rows.repartition(7)).select(
        "document.doc_id", "size", "target", "copies", "document.source"), "size", "target", "copies", "source")
    taken, target = Counter(), {}
    for size, goal, copies, source in first.values():
        taken[source] += size * copies
        target[source] = goal
        assert 0 <= copies <= 2
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    mixed = mixing.repeat_documents(mixing.mix_sources(rows))
    assert mixed.columns == rows.columns and mixed.count() == sum(c for _, _, c, _ in first.values())
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_documents_of_the_last_tickets_are_taken_too(spark):
    """One document a source, wherever its ticket lies: a target of over half its size takes it."""
    tickets = [(1 << 63) - 5, ((1 << 63) - (1 << 52)), -(1 << 63), 0, (1 << 62) + 9]
    sized = spark.createDataFrame([(f"s{i}", 100, t) for i, t in enumerate(tickets)], "source string, size long, ticket long")
    targets = spark.createDataFrame([(f"s{i}", 100, 83.0) for i in range(5)], "source string, source_size long, target double")
    draws = mixing._draws(sized, targets)
    taken = sized.join(draws, "source").where("all_more or ticket < cut")
    assert taken.count() == 5
    none = mixing._draws(sized, targets.withColumn("target", F.lit(17.0)))
    assert sized.join(none, "source").where("all_more or ticket < cut").count() == 0


# ------------------------------------------------------------------ learned scores

def labelled(spark, make, n=300, seed=7):
    rng = np.random.default_rng(seed)
    return [(i, make(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(n)]


def test_toxic_passages_are_found_and_scored(spark):
    def text(rng, toxic):
        """Made-up words; some of the insults stand for real ones."""
        words = [str(w) for w in rng.choice([f"{a}{b}" for a in "bdfgklmn" for b in ("a", "emo", "irun", "ost")], 80)]
        if toxic:
            for _ in range(4):
                words.insert(int(rng.integers(len(words))), str(rng.choice(["grubface", "mudhead", "slimeball"])))
        return " ".join(words)

    rows = labelled(spark, text)
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.where("doc_id % 3 <> 1"))
    held = [r for r in rows if r[0] % 3 == 1]
    found = by_id(toxicity.score_documents(data.where("doc_id % 3 = 1"), model), "score", "passages")
    assert all((found[i][0] >= 0.7) == toxic for i, _, toxic in held)
    assert all(bool(found[i][1]) for i, _, toxic in held if toxic)
    odd = by_id(toxicity.score_documents(documents(spark, ODD), model), "score")
    assert all(0 <= score < 0.5 for score in odd.values())
    assert toxicity.train(data.where("doc_id < 0")).words == {}


def maximal_segments(row: list[float], start: int, end: int) -> list[tuple[float, int, int]]:
    """The best segment of a stretch, and those of what lies before and after it."""
    best, a, b = max(((sum(row[a:b]), a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0, 0, 0))
    return [] if best <= 0 else [*maximal_segments(row, start, a), (best, a, b - 1), *maximal_segments(row, b, end)]


def test_segments_match_brute_force():
    """All segments are found, and the best one's sum equals the best sum over all pairs of ends."""
    rng = np.random.default_rng(8)
    for _ in range(300):
        row = [float(x) for x in np.where(rng.random(60) < 0.15, rng.uniform(0.5, 5, 60), -rng.uniform(0.1, 0.7, 60))]
        best = max(sum(row[a:b]) for a in range(60) for b in range(a + 1, 61))
        found = toxicity.segments(row)
        assert best <= 0 and not found or max(s for s, _, _ in found) == pytest.approx(best)
        assert all(sum(row[a:b + 1]) == pytest.approx(s) for s, a, b in found)
        assert [x[1:] for x in found] == [x[1:] for x in maximal_segments(row, 0, 60)]
        assert toxicity.segments(row, 2) == [x for x in found if sum(s > 0 for s in row[x[1]:x[2] + 1]) > 1]


def test_a_weaker_passage_far_behind_a_strong_one_is_listed():
    scores = [5.0] * 6 + [-0.02] * 600 + [5.0] * 2
    assert [(round(s, 6), a, b) for s, a, b in toxicity.segments(scores)] == [(30, 0, 5), (10, 606, 607)]


def test_words_count_whole_and_stems_by_their_different_words(spark):
    """'pathetic' says nothing about 'path'; a stem that begins many made-up insults speaks for a new one."""
    parts = ("ba", "demo", "firu", "klos", "nat", "vime", "zor")
    clean = [f"the {a}{b}{c} was near the mill and we saw it again" for a in parts for b in parts for c in parts]
    toxic = [f"the pathetic worthless {stem}{end} was here again" for stem in ("grubf", "mudhe") for end in
             ("ace", "oot", "ist", "ling", "ard", "ert", "oid", "ump", "ock", "atch")] * 5
    rows = [(i, text, int(i >= len(clean))) for i, text in enumerate(clean + toxic)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["The mountain path was worth the climb, and we saw the lake.", "Set the path to the log file in the settings.",
             "A pathetic view.", "the grubfunk and the grubfest", "the pathetic worthless grubfunk was here"]
    score = by_id(toxicity.score_documents(documents(spark, texts), model), "score")
    assert max(score[0], score[1], score[2]) < min(0.5, score[3]) and score[4] >= 0.7
    assert min(model.words.values()) < 0 and model.decay != 1


def test_quality_network_separates_held_out_texts(spark):
    def text(rng, junk):
        words = rng.choice(PROSE.split(), 60)
        return " ".join(f"{w}$$$" if junk else w for w in words)

    rows = [(i, t, 1 - junk) for i, t, junk in labelled(spark, text)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_model.train(data, data.where("doc_id % 5 <> 0").select("doc_id", "quality"), 60)
    scored = by_id(quality_model.score_documents(data, network).select("document.doc_id", "score"), "score")
    assert all((scored[i] >= 0.3) == quality for i, _, quality in rows if i % 5 == 0)
    odd = quality_model.score_documents(documents(spark, ODD), network)
    assert odd.where(F.col("score").between(0, 1)).count() == len(ODD) and odd.select("document.*").columns[4] == "score"


def test_whole_documents_count_for_quality():
    """A filter that knows one byte finds it wherever it stands."""
    filters = np.zeros((quality_model.CHUNK, 513, 1), np.float32)
    filters[:, ord("#")] = 1
    network = quality_model.Network(filters, np.array([5.0]), 0.0)
    low, high = network.score(["a" * 5000 + "b", "a" * 5000 + "#"])
    assert low == pytest.approx(0.5) and high > 0.9


def test_digest_of_ids_is_that_of_their_text(spark, ranks):
    row = byte_bpe.encode_documents(documents(spark, [PROSE]), ranks).select(
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)).first()
    ids = byte_bpe.encoding(ranks).encode_ordinary(PROSE)
    assert row[0] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
