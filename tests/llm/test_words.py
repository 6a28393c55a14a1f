import re

import pyarrow as pa

from funnelstar.llm.words import ALPHANUMERIC, BLANK_SEPARATED, BLANK_SEPARATED_EXACT, blocks, find_words, windows

TEXTS = ["The cat, the CAT.", None, "", "  ", "x", "Été été d'été 42", "a\x0bb\x1fc", "the cat"]


def split(text, rule):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+" if rule is ALPHANUMERIC else r"[^\x20\x09-\x0D]+"
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if rule.fold_case else text or ""
    return re.findall(pattern, folded)


def test_equal_words_have_equal_hashes_and_others_do_not():
    for rule in (ALPHANUMERIC, BLANK_SEPARATED, BLANK_SEPARATED_EXACT):
        found = find_words(pa.array(TEXTS), rule)
        expected = [split(t, rule) for t in TEXTS]
        assert list(found.first[1:] - found.first[:-1]) == [len(words) for words in expected]
        by_word = {}
        for word, code in zip((w for words in expected for w in words), found.hashes.tolist()):
            assert by_word.setdefault(word, code) == code
        assert len(set(by_word.values())) == len(by_word)


def test_windows_stay_inside_their_text():
    found = find_words(pa.array(["a b c", "b c", "c"]), ALPHANUMERIC)
    values, first = windows(found, 2)
    assert first.tolist() == [0, 2, 3, 3]
    assert values[1] == values[2] != values[0]


def test_blocks_hold_all_rows_in_order_and_long_texts_alone():
    texts = ["a" * 10, None, "b" * 3_000_000, "c", ""]
    parts = list(blocks([pa.RecordBatch.from_pydict({"text": texts})]))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert len(parts) > 1
