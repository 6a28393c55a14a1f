import random
import re
from collections import Counter

from funnelstar.llm.collocations import collocations


def expected(docs, least, top):
    """Counts all phrases in plain dictionaries."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in phrases.items():
        inside = [b for (other, *longer), b in phrases.items() if other == lang and len(longer) > len(words)
                  and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out = []
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_equals_counting_all_phrases(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "New", "York", "new"]
    docs = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " \t", "  ", ", ", ".\n", " ? "]) for _ in range(rng.randrange(60)))
        docs.append((rng.choice(["en", "de", None]), text + "In The Long Run " * (i % 3)))
    docs += [("en", None), ("en", ""), ("fr", "one"), (None, ",,")]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    for least, top in ((5, 60), (30, 2000)):
        rows = sorted(tuple(r) for r in collocations(table, least=least, top=top).collect())
        assert len(rows) >= 10 and rows == expected(docs, least, top)


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "if(doc_id = 9, null, 'en') as lang", "1 as n", "2 as phrase")
    rows = collocations(docs, least=2).collect()
    assert rows and {r.lang for r in rows} == {"en"}
    assert collocations(docs.where("false")).count() == 0
