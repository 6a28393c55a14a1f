"""Byte-level byte-pair encoding by a lazily built finite-state transducer, and streaming decoding.

A piece of text is encoded in one pass from left to right. While reading, the
transducer keeps every way in which the bytes read last may still become part of
a longer token, and writes a token as soon as all those ways agree on it. That
needs no more lookahead than the longest token. Its states and transitions are
worked out when text first needs them and are then looked up, so frequent text
runs through a finished automaton.

Two facts make one pass enough. A piece's encoding ends with exactly one token
that the merges can produce there, and neighbouring tokens stand together in an
encoding exactly if the merges leave that pair alone.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelstar.llm.token_counts import SPLIT_PATTERN, splitter

#: What a Python process keeps between texts and tasks, some 200 MB at most: states of about
#: 600 bytes, pairs of tokens and pieces of about 200 bytes each.
#: Half of them take half the memory, and rare text more time.
KEPT_STATES = 200_000
KEPT_PAIRS = 50_000
#: Pieces of so many bytes are seldom met again.
LONG_PIECE = 100
DECODE_CHUNK = 4096
BYTES = [bytes([b]) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int], parts_left: int = 1) -> list[bytes]:
    """Join neighbours in the order of their joint rank, the leftmost first, until none can be joined."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > parts_left:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def packed(token: int) -> bytes:
    return token.to_bytes(4, "little")


class Transducer:
    """Reads bytes, writes token ids, four bytes each.

    A state holds one reading per place where the next token may begin: the
    token before that place, the tokens not yet written, and the bytes since.
    The reading without such bytes comes last; it is the one that holds if the
    piece ends here.
    """

    START = ((b"", (), b""),)

    def __init__(self, ranks: dict[bytes, int], most_states: int = KEPT_STATES):
        self.ranks, self.most_states = ranks, most_states
        self.joined: dict[bytes, list[bytes]] = {}
        self.known: dict[tuple[bytes, bytes], bool] = {}
        #: For each proper beginning of a token, the earliest rank at which its first byte is joined to the right.
        self.beginnings: dict[bytes, int] = {}
        #: For each token, the rank at which its last byte is joined to the left.
        self.closed = {token: self.edge_rank(token, 1) for token in ranks}
        for token in ranks:
            opened = self.edge_rank(token, 0)
            for n in range(1, len(token)):
                self.beginnings[token[:n]] = min(opened, self.beginnings.get(token[:n], opened))
        self.reset()

    def reset(self) -> None:
        self.known.clear()
        self.numbers = {self.START: 0}
        self.states = [self.START]
        #: Next state and output by state and byte.
        self.steps: dict[int, tuple[int, bytes]] = {}

    def edge_rank(self, token: bytes, side: int) -> int:
        """Rank of the join that takes in the token's first (0) or last (1) byte."""
        while len(token) > 1 and len(parts := self.halves(token)) == 2:
            if len(parts[side]) == 1:
                return self.ranks[token]
            token = parts[side]
        return len(self.ranks)

    def may_begin(self, last: bytes, since: bytes) -> bool:
        """Whether some token beginning with `since` may stand after `last`; may be true if none can.

        It is false if the two bytes that meet there are joined before either
        is taken in by its own side.
        """
        if not last:
            return True
        meeting = self.ranks.get(last[-1:] + since[:1], len(self.ranks))
        return meeting >= min(self.beginnings[since], self.closed[last])

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts joined last when the merges make this token; a single part if they never do."""
        if token not in self.joined:
            made = merge(token, self.ranks) == [token]
            self.joined[token] = merge(token, self.ranks, parts_left=2) if made else [token]
        return self.joined[token]

    def is_token(self, last: bytes, token: bytes) -> bool:
        """Whether the merges can leave `token` standing right after `last`.

        The joins inside both tokens are undone, latest first. If the parts
        that then meet could have been joined sooner, they would have been.
        """
        if token not in self.ranks or len(token) > 1 and len(self.halves(token)) == 1:
            return False
        soonest = len(self.ranks)
        while last:
            if self.ranks.get(last + token, soonest) < soonest:
                return False
            left, right = (self.ranks[t] if len(t) > 1 else -1 for t in (last, token))
            if left > right:
                soonest, last = left, self.halves(last)[1]
            elif right >= 0:
                soonest, token = right + 1, self.halves(token)[0]
            else:
                break
        return True

    def build_step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Follow every reading by one more byte and write what all of them share."""
        readings, ended = [], None
        for last, waiting, since in self.states[state]:
            since += BYTES[byte]
            pair = last, since
            if ended is None and since in self.ranks:
                if pair not in self.known:
                    if len(self.known) >= KEPT_PAIRS:
                        self.known.clear()
                    self.known[pair] = self.is_token(last, since)
                if self.known[pair]:
                    ended = since, (*waiting, packed(self.ranks[since])), b""
            if since in self.beginnings and self.may_begin(last, since):
                readings.append((last, waiting, since))
        if ended:
            readings.append(ended)
        shared = 0
        if readings[0][1]:
            shared = len(os.path.commonprefix([waiting for _, waiting, _ in readings]))
        written = b"".join(readings[0][1][:shared])
        key = tuple((last, waiting[shared:], since) for last, waiting, since in readings) if shared else tuple(readings)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = step = self.numbers[key], written
        return step

    def run(self, piece: bytes) -> bytes:
        if len(self.states) > self.most_states:
            self.reset()
        state, out, steps = 0, [], self.steps
        for byte in piece:
            state, written = steps.get(state << 8 | byte) or self.build_step(state, byte)
            if written:
                out.append(written)
        return b"".join((*out, *self.states[state][-1][1]))


class Pieces(dict):
    """Packed ids of a piece of text: pieces in the vocabulary at once, others through the transducer.

    Half of the pieces kept are those met last, the other half those before them, so
    frequent pieces stay while rare ones go.
    """

    def __init__(self, ranks: dict[bytes, int], most: int):
        self.ranks, self.transducer, self.older, self.most = ranks, Transducer(ranks, most), {}, most

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            raw = piece.encode()
            ids = packed(self.ranks[raw]) if raw in self.ranks else self.transducer.run(raw)
            if len(raw) >= LONG_PIECE:
                return ids
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts without special tokens; words with unsettled characters go to the tokenizer library."""

    def __init__(self, ranks_path: str, kept: int = KEPT_STATES):
        ranks = read_ranks(ranks_path)
        self.pieces = Pieces(ranks, kept)
        self.splitter = splitter()
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def library_ids(self, text: str) -> bytes:
        return np.array(self.library.encode_ordinary(text), np.dtype("<i4")).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = []
        for part, settled in self.splitter.stretches(text):
            parts += map(self.pieces.__getitem__, self.splitter.pretokens(part)) if settled else [self.library_ids(part)]
        return np.frombuffer(b"".join(parts), np.dtype("<i4"))


@cache
def encoder(ranks_path: str, kept: int = KEPT_STATES) -> Encoder:
    """One encoder per Python process: what it has learnt serves the next task too, within fixed limits."""
    return Encoder(ranks_path, kept)


def decode_stream(ids: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of a stream of id chunks; a character cut by a chunk's end comes out with the next chunk."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in ids:
        yield machine.decode(b"".join(map(tokens.__getitem__, chunk.tolist())))
    yield machine.decode(b"", final=True)


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))


def decode(ids: np.ndarray, tokens: list[bytes]) -> str:
    return "".join(decode_stream((ids[i : i + DECODE_CHUNK] for i in range(0, len(ids), DECODE_CHUNK)), tokens))


def encode_column(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the token ids of the text column; null and empty texts give an empty list."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(ranks_path)
        for texts in batches:
            yield lists([known.encode(t.as_py() or "") for t in texts])
        pa.default_memory_pool().release_unused()

    return docs.withColumn(name, encode(F.col(text)))


def decode_column(docs: DataFrame, ranks_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids; null gives an empty text, bytes that are no UTF-8 give U+FFFD."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = list(read_ranks(ranks_path))
        for rows in batches:
            yield pa.array([decode(np.array(ids.as_py() or [], np.int32), tokens) for ids in rows], pa.string())

    return docs.withColumn(name, decoded(F.col(ids)))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "coded", kept: int = KEPT_STATES) -> DataFrame:
    """Add a struct of the token ids and the text decoded from them, made in one Python process per task.

    Each process keeps up to `kept` states and as many pieces of text for its next tasks.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(ranks_path, kept)
        tokens = list(known.pieces.ranks)
        for texts in batches:
            ids = [known.encode(t.as_py() or "") for t in texts]
            back = pa.array([decode(row, tokens) for row in ids], pa.string())
            yield pa.StructArray.from_arrays([lists(ids), back], ["ids", "decoded"])
        pa.default_memory_pool().release_unused()

    return docs.withColumn(name, coded(F.col(text)))


def document_codes(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, path).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
