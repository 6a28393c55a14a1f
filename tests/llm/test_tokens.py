import os

import tiktoken
from funnelstar.llm.byte_pair_codec import Encoder, Transducer, decode_column, encode_column, merge, round_trip
from funnelstar.llm.token_counts import SPLIT_PATTERN, TokenCounter, add_token_counts
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
COUNTS = os.path.join(FOLDER, "byte_bpe_50k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")

counter = TokenCounter(COUNTS)
library = Tokenizer.from_file(COUNTS)
encoder = Encoder(RANKS)
reference = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.pieces.ranks, special_tokens={})

texts = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  \n\t'seth aeiou.,-0123")), max_size=60)


@settings(max_examples=400, deadline=None)
@given(texts)
def test_counts_and_ids_equal_the_libraries(text):
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_most_scripts_need_no_library(monkeypatch):
    text = "مرحبا بالعالم ٣ שלום עולם Բարեւ ಕನ್ನಡ 𝒳 = 𝔸² ₂ "
    ids, count = reference.encode_ordinary(text), len(library.encode(text, add_special_tokens=False).ids)
    monkeypatch.setattr(encoder, "library_ids", None)
    monkeypatch.setattr(counter, "library_count", None)
    assert encoder.encode(text).tolist() == ids and counter.count(text) == count


def test_special_strings_count_as_the_library_counts_them():
    assert counter.count("a<|endoftext|>b") == 3
    assert encoder.encode("a<|endoftext|>b").tolist() == reference.encode_ordinary("a<|endoftext|>b")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" th", "an", "e", "in", "g", "aa", "  ", "ed", "ション", "é"]), max_size=8))
def test_transducer_equals_merging(parts):
    piece = "".join(parts).encode()
    ids = b"".join(encoder.pieces.ranks[t].to_bytes(4, "little") for t in merge(piece, encoder.pieces.ranks))
    assert encoder.pieces.transducer.run(piece) == ids


def test_transducer_starts_over_when_it_has_too_many_states():
    small = Transducer({bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257, b"bc": 258}, 5)
    for _ in range(5):
        assert small.run(b"abcab") == small.run(b"abc") + small.run(b"ab")


def test_columns_take_odd_rows(spark, odd_docs, no_docs):
    coded = decode_column(encode_column(add_token_counts(odd_docs, COUNTS), RANKS), RANKS).toPandas()
    assert len(coded) == odd_docs.count()
    assert (coded.decoded == coded.text.fillna("")).all()
    assert (coded.n_tokens == [counter.count(t or "") for t in coded.text]).all()
    back = round_trip(odd_docs, RANKS).selectExpr("coded.decoded = coalesce(text, '') as same").toPandas()
    assert back.same.all()
    assert round_trip(no_docs, RANKS).count() == add_token_counts(no_docs, COUNTS).count() == 0
