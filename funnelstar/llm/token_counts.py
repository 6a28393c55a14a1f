"""Token counts of whole texts without building the tokens.

Texts are split into pre-tokens as the tokenizer does. Before any text is read,
each vocabulary string is encoded alone: those that give one token are proven to
count as one wherever they stand as a pre-token, because merges never cross
pre-token borders. Only the other pre-tokens go through the merges, and their
counts are kept for reuse.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Scripts whose characters were of the same kind (letter, number, other) in all Unicode versions in use.
SETTLED_RANGES = r"\x00-՗ऀ-౛ഀ-₎₠-ꟍꭰ-￿\U0001F000-\U0001FAFF"
KEPT_COUNTS = 500_000


def kind(category: str) -> str:
    return category[0] if category[0] in "LN" else "other"


@cache
def settled_characters() -> str:
    """A character class of everything that is of the same kind in all Unicode versions in use.

    Besides the settled ranges these are characters that the oldest version at hand
    knows and that have kept their kind since.
    """
    old = unicodedata.ucd_3_2_0.category
    outside = regex.compile(f"[^{SETTLED_RANGES}]").match
    kept = [c for c in map(chr, range(sys.maxunicode + 1))
            if outside(c) and old(c) not in ("Cn", "Cs") and kind(old(c)) == kind(unicodedata.category(c))]
    ends = [i for i, (a, b) in enumerate(zip(kept, kept[1:])) if ord(b) != ord(a) + 1]
    runs = zip([0, *(i + 1 for i in ends)], [*ends, len(kept) - 1])
    return SETTLED_RANGES + "".join(f"\\U{ord(kept[a]):08x}-\\U{ord(kept[b]):08x}" for a, b in runs)


class Splitter:
    """Splits texts into pre-tokens, as byte-level tokenizers do before merging.

    A word may hold a character that is a letter to one Unicode version and none to
    another. Such a word is left to the tokenizer's own library, and only it: pre-tokens
    never reach across white space but for the one character before a word.
    """

    def __init__(self):
        self.pretokens = regex.compile(SPLIT_PATTERN).findall
        self.unsettled = regex.compile(f"[^{settled_characters()}]").search
        self.words = regex.compile(r"\s?\S+").finditer

    def stretches(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text in order, cut into stretches to split here (true) and words for the library (false)."""
        start = 0
        if not text.isascii() and self.unsettled(text):
            for word in self.words(text):
                if self.unsettled(word[0]):
                    yield text[start : word.start()], True
                    yield word[0], False
                    start = word.end()
        yield text[start:], True


@cache
def splitter() -> Splitter:
    return Splitter()


def byte_alphabet() -> dict[str, int]:
    """Printable characters that stand for the 256 bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def single_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that encode alone as exactly one token, each with the count 1."""
    alphabet = byte_alphabet()
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token not in added:
            try:
                strings.append(bytes(alphabet[c] for c in token).decode())
            except UnicodeDecodeError:  # part of a character: never a pre-token
                continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return {s: 1 for s, e in zip(strings, encoded) if len(e.ids) == 1}


class PretokenCounts(dict):
    """Token count of a pre-token: proven ones at once, others by merging on first sight."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.proven = single_tokens(tokenizer)
        super().__init__(self.proven)

    def __missing__(self, pretoken: str) -> int:
        n = len(self.tokenizer.encode(pretoken, add_special_tokens=False).ids)
        if len(self) >= len(self.proven) + KEPT_COUNTS:
            self.clear()
            self.update(self.proven)
        self[pretoken] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, added tokens in the text included."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts = PretokenCounts(self.tokenizer)
        self.splitter = splitter()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def library_count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if any(a in text for a in self.added):
            return self.library_count(text)
        return sum(sum(map(self.counts.__getitem__, self.splitter.pretokens(part))) if settled else self.library_count(part)
                   for part, settled in self.splitter.stretches(text))


@cache
def token_counter(path: str) -> TokenCounter:
    """One counter per Python process: the proof and the kept counts serve the next task too."""
    return TokenCounter(path)


def add_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the token count of the text column; null and empty texts have 0 tokens.

    The tokenizer file must be readable under this path on every executor.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_path)
        for texts in batches:
            yield texts.map(lambda t: counter.count(t) if t else 0).astype("int64")

    return docs.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return add_token_counts(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
