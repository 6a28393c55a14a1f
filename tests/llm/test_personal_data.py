import re

from funnelstar.llm.personal_data import formatted, personal_data
from hypothesis import given, settings
from hypothesis import strategies as st

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("ab@@..-_+ 0123456789()é\n"), max_size=50))
def test_formats_equal_plain_patterns(text):
    assert formatted(text) == [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_trusted_contexts_reveal_other_identifiers(spark, odd_docs, no_docs):
    # Addresses and numbers are made up for the test.
    docs = [(i, f"please write to member contact p{i}@mail.example now") for i in range(12)]
    docs += [(50, "please write to member contact QX-448812 now"), (51, "the year 20261 came"), (52, None)]
    rows = {r.id: (len(r.base), [tuple(s) for s in r.spans]) for r in personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[3] == (1, [(1, 31, 46)]) and rows[50] == (0, [(5, 31, 40)]) and rows[51] == rows[52] == (0, [])
    assert personal_data(odd_docs).where("size(spans) > 0").count() == 0 and personal_data(no_docs).count() == 0
