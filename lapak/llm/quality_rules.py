"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Every line is held against three rules:

- punctuation: marks such as ``***``, ``%%%`` or ``!!`` on many of its words;
- navigation: a row of short items between separators, or a short line
  that doesn't end like a sentence;
- boilerplate: licence, cookie, log-in and similar stock phrases.

Lines that fail are removed. A document is kept if its words pass the base
measures and the removed lines hold no more than ``max_lost`` of its
characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.llm.words import BLANKS

SYMBOLS = "#*$%&|<>"
MARKS = re.compile(r"[#*$%&<>=~^{}\\]+|!{2,}|\?{2,}")
#: A text without any of these has no marks.
MARK_SIGNS = (*"#*$%&<>=~^{}\\", "!!", "??")
SEPARATORS = re.compile(r"[|•·»›→]")
STOCK_PHRASES = (
    "all rights reserved", "licensed under", "licenced under", "released under", "terms of use", "terms of service",
    "privacy policy", "use cookies", "uses cookies", "accept cookies", "enable javascript", "click here", "log in to",
    "sign up for", "subscribe to")
SENTENCE_END = re.compile(r"""[.!?…:;。！？।][)"'”’»\]]*$""")

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("lost_chars", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
])


def has_any(text: str, parts: tuple[str, ...]) -> bool:
    return any(part in text for part in parts)


def line_fails(line: str, marks: bool = True, stock: bool = True, marks_per_word: float = 0.3, short: int = 4) -> str | None:
    """The first rule that a line breaks: 'punctuation', 'navigation', 'boilerplate' or None.

    ``marks`` and ``stock`` may be False if the whole text is known to have none.
    """
    n = len(line.split())
    if not n:
        return None
    if marks and len(MARKS.findall(line)) > marks_per_word * n:
        return "punctuation"
    separators = len(SEPARATORS.findall(line))
    if separators > 1 and separators > 0.15 * n or n < short and not SENTENCE_END.search(line.rstrip()):
        return "navigation"
    if stock and has_any(line.lower(), STOCK_PHRASES):
        return "boilerplate"
    return None


def repeated_words(words: list, window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, found in enumerate(windows):
        if times[found] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: str, max_lost: float) -> tuple:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(BLANKS)]
    repeats = repeated_words(words)
    marks, stock = has_any(text, MARK_SIGNS), has_any(text.lower(), STOCK_PHRASES)
    good = [line for line in lines if not line_fails(line, marks, stock)]
    cleaned = "\n".join(good)
    lost = len(text) - len(cleaned)
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (cleaned, len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(filled) - len(set(filled)), repeats, lost, base_failed,
            not base_failed and lost <= max_lost * len(text))


def clean_documents(documents: DataFrame, max_lost: float = 0.4) -> DataFrame:
    """One row per document: its cleaned text, the base measures and the verdict.

    Reads ``doc_id`` and ``text``; other columns don't matter. A null text
    counts as empty: no words, so the base check fails. Repeated rows are
    measured one by one; an empty table gives no rows.

    Columns: doc_id, text (without the failed lines), n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, lost_chars, base_failed (under
    50 words, or over half of them in repeated three-word windows), kept.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text or "", max_lost) for text in batch.column("text").to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in SCHEMA.names[1:]]
            arrays = [pa.array(column, field.type) for column, field in zip(columns, list(SCHEMA)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema=SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        clean, "doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, lost_chars long, base_failed boolean, kept boolean")
