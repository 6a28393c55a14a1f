from funnelstar.llm.quality_rules import apply_rules

from tests.llm.conftest import prose


def test_counts_and_verdicts(spark, odd_docs, no_docs):
    line = prose(60)
    docs = [
        (1, line), (2, f"{line}\nHome | About | Contact | Shop |\n{line}"), (3, "# " * 60 + prose(60).replace(" ", "$$ ")),
        (4, "short text"), (5, "\n".join(["Home | News | Shop |"] + [f"a{i} | b{i} | c{i} | d{i}" for i in range(40)])), (6, None),
    ]
    rows = {r.doc_id: r for r in apply_rules(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (rows[1].n_words, rows[1].kept, rows[1].clean_text) == (60, True, line)
    assert (rows[2].n_dup_lines, rows[2].n_symbols, rows[2].n_repeat_words, rows[2].clean_text) == (1, 4, 120, line)
    assert rows[2].base_failed and not rows[3].kept and rows[4].base_failed
    assert not rows[5].base_failed and not rows[5].kept
    assert (rows[6].n_words, rows[6].kept) == (0, False)
    assert apply_rules(odd_docs).count() == odd_docs.count() and apply_rules(no_docs).count() == 0


def test_menus_go_but_headings_and_verse_stay(spark):
    menu = ["Home", "About us", "", "Our shops", "Help", "Contact", "Sign in"]
    verse = [f"{w} over the quiet hill" for w in prose(12).split()]
    text = "\n".join(["A heading", prose(40) + ".", *menu, "The end.", *verse, "One", "Two", "Three"])
    docs = [(1, text), (2, "\n".join(f"Entry {w}" for w in prose(60).split())), (3, "\n".join(f"{w}," for w in prose(60).split()))]
    rows = {r.doc_id: r for r in apply_rules(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text.split("\n") == ["A heading", prose(40) + ".", "", "The end.", *verse, "One", "Two", "Three"]
    assert not rows[2].base_failed and not rows[2].kept and rows[2].kept_words == 0
    assert rows[3].kept
