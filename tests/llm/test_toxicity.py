import random

from funnelstar.llm.toxicity import add_severity, fit

from tests.llm.conftest import WORDS


def sample(rows, seed):
    """Made-up texts with none to many invented insults; the grade grows with their number."""
    random.seed(seed)
    out = []
    for i in range(rows):
        grade = random.choice([0, 0, 1, 2, 3])
        words = random.choices(WORDS, k=40) + [random.choice(["grumbo", "snarkel"]) + random.choice(["", "ish", "ing"]) for _ in range(3 * grade)]
        random.shuffle(words)
        out.append((i, " ".join(words), grade))
    return out


def test_held_out_grades_and_binary_labels(spark, odd_docs, no_docs):
    train = spark.createDataFrame(sample(400, 1), "id long, text string, grade int")
    test = spark.createDataFrame(sample(200, 2), "id long, text string, truth int")
    rows = add_severity(test, fit(train, train.select("id", "grade"))).toPandas()
    assert (rows.toxic == (rows.truth > 0)).mean() > 0.97 and (rows.grade == rows.truth).mean() > 0.8
    assert rows.groupby("truth").severity.mean().is_monotonic_increasing
    binary = fit(train, train.selectExpr("id", "cast(grade > 0 as int) as grade"))
    rows = add_severity(test, binary).toPandas()
    assert (rows.toxic == (rows.truth > 0)).mean() > 0.97 and rows.grade.max() == 3
    assert add_severity(odd_docs, binary).where("toxic").count() == 0 and add_severity(no_docs, binary).count() == 0


def test_without_labels_every_text_is_clean(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id as id", "text")
    model = fit(docs, spark.createDataFrame([], "id long, grade int"))
    assert add_severity(odd_docs, model).where("toxic or grade > 0").count() == 0
