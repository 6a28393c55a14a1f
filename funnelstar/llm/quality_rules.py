"""Line-first cleaning of documents.

Every line is judged on its own: lines that are navigation, boilerplate or noise
are removed. A document is then rejected if too little of its text is left, or
if the text as a whole is too short or repeats itself. A short line without closing
punctuation is taken for a menu entry only among others like it, so headings and
verse survive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelstar.llm.words import BLANK_SEPARATED_EXACT, blocks, find_words, text_bytes, windows

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: A document must keep this share of its words.
LEAST_KEPT = 0.5
#: Share of a line's words that may carry symbols, or end in one.
MOST_SYMBOL_WORDS = 0.3
#: Words in capitals only, in a line of at least LONG_LINE words.
MOST_CAPITALS = 0.7
LONG_LINE = 8
#: So many short lines in a row, none of them closed by punctuation, are a menu.
MENU_LINES = 5
MENU_WORDS, MENU_CHARACTERS = 3, 30

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEPARATOR = re.compile(r"[|>»•·]")
SYMBOL = re.compile(r"[#*$%&|<>{}\[\]\\^~=_]")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies|"
    r"enable javascript|skip to (?:main )?content|sign up for our newsletter|click here to|lorem ipsum|"
    r"share (?:this )?on (?:facebook|twitter)|log ?in to your account|powered by wordpress",
    re.IGNORECASE,
)

OUTPUT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, kept_words long, clean_text string"
)


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line is navigation, boilerplate or noise rather than text."""
    n = len(words)
    if BOILERPLATE.search(line) and n < 40:
        return True
    marked = sum(map(bool, map(SYMBOL.search, words))) if SYMBOL.search(line) else 0
    if n >= 3 and (marked > MOST_SYMBOL_WORDS * n or len(SEPARATOR.findall(line)) > MOST_SYMBOL_WORDS * n):
        return True
    if n >= LONG_LINE and line.isupper():
        return True
    return n >= LONG_LINE and len(set(words)) <= 0.2 * n


def menu_entry(line: str) -> bool:
    """Whether a line that is not blank has few words and ends in a letter or digit."""
    return len(line) <= MENU_CHARACTERS and len(words := WORD.findall(line)) <= MENU_WORDS and words[-1][-1].isalnum()


def menu_lines(lines: list[str]) -> set[int]:
    """Numbers of the lines that stand in a menu; blank lines do not end it."""
    found = set()
    for entry, run in groupby((n for n, line in enumerate(lines) if WORD.search(line)), lambda n: menu_entry(lines[n])):
        if entry and len(numbers := list(run)) >= MENU_LINES:
            found.update(numbers)
    return found


def clean_lines(text: str) -> tuple[str, int, int]:
    """The text without failing and repeated lines, its words, and how many lines repeat an earlier one."""
    kept, seen, kept_words, repeats = [], set(), 0, 0
    lines = text.split("\n")
    menus = menu_lines(lines)
    for number, line in enumerate(lines):
        words = WORD.findall(line)
        if not words:
            kept.append(line)
        elif line in seen:
            repeats += 1
        else:
            seen.add(line)
            if number not in menus and not line_fails(line, words):
                kept.append(line)
                kept_words += len(words)
    return "\n".join(kept), kept_words, repeats


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a flat array over each text's part of it."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[first[1:]] - running[first[:-1]]


def repeated_words(grams: np.ndarray, first_gram: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a 3-word window found at least twice in that text."""
    text = np.repeat(np.arange(len(first_gram) - 1), np.diff(first_gram))
    order = np.lexsort((grams, text))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.arange(len(grams)) - first_gram[text] + first_word[text]
    inside = np.zeros(first_word[-1], bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return totals(inside, first_word)


def judge(block: pa.RecordBatch) -> list[pa.Array]:
    texts = block.column("text").fill_null("")
    words = find_words(texts, BLANK_SEPARATED_EXACT)
    grams, first_gram = windows(words, 3)
    data, offsets = text_bytes(texts)
    n_words = np.diff(words.first)
    separator = np.isin(data, np.frombuffer(BLANK_SEPARATED_EXACT.separators, np.uint8))
    chars = totals(~separator & ((data & 0xC0) != 0x80), offsets)
    symbols = totals(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
    repeated = repeated_words(grams, first_gram, words.first)
    cleaned, kept_words, repeats = zip(*map(clean_lines, texts.to_pylist()))
    failed = (n_words < LEAST_WORDS) | (repeated > MOST_REPEATED * n_words)
    kept_words = np.array(kept_words)
    kept = ~failed & (kept_words >= LEAST_KEPT * n_words)
    return [pa.array(x) for x in (n_words, chars, symbols, np.array(repeats), repeated, failed, kept, kept_words, cleaned)]


def apply_rules(docs: DataFrame, columns: str = "doc_id long") -> DataFrame:
    """Judge and clean the column `text`; returns the given other columns with the results.

    clean_text has neither failing lines nor repeats of earlier lines. Null and
    empty texts have no words and are rejected. Each row is judged by itself.
    """
    names = [c.split()[0] for c in columns.split(",")]

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [c.split()[0] for c in OUTPUT.split(", ")]
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([*map(block.column, names), *judge(block)], [*names, *results])

    return docs.select(*names, "text").mapInArrow(rules, f"{columns}, {OUTPUT}")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).drop("clean_text")
