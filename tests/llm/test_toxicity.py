"""Toxicity scores: held-out accuracy, and odd labels."""

from __future__ import annotations

from skein.llm import toxicity
from skein.llm.queries import toxicity_scores
from tests.llm.support import by_id, documents


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = by_id(toxicity_scores(spark, folder))
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows.values())
    held = [(rows[i].predicted, toxic) for i, toxic in labels.items() if i in rows and rows[i].held_out]
    caught = [guess for guess, toxic in held if toxic]
    assert len(held) > 500
    assert sum(caught) >= 0.85 * len(caught)
    assert sum(guess for guess, toxic in held if not toxic) <= 0.01 * len(held)


def test_odd_rows_and_labels(spark):
    # Made-up texts; the insults are there to be found.
    texts = [None, "", "you are an idiot", "a fine day", "YOU 1D10T", "!" * 10_000] * 8
    docs = documents(spark, texts)
    schema = "doc_id LONG, toxic INT"
    labels = [(i, int(i % 6 in (2, 4))) for i in range(40)] + [(None, 1), (3, None), (2, 1), (999, 0)]
    rows = by_id(toxicity.score_toxicity(docs, spark.createDataFrame(labels, schema)))
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows.values())
    for given, score in (([], 0.0), ([(1, 1)], 1.0)):
        found = toxicity.score_toxicity(docs, spark.createDataFrame(given, schema)).collect()
        assert {row.score for row in found} == {score}


def test_disguised_insults():
    # Made-up texts; the insults are there to be found.
    for word in ("id10t", "stup1d", "m0r0n", "l0s3r", "1d10t", "p4th3tic", "$tupid", "M0R0N", "1oser", "f**l"):
        features = toxicity.text_features(f"what a {word}, really", frozenset())[0]
        assert (features[0], features[2], features[7]) == (1, 1 / 4, 1 / 4), word
    assert toxicity.text_features("in 2024 we **all** paid 100 $ (or 5)", frozenset())[0][7] == 0


def test_nearest_insult_in_long_texts():
    text = "fool " * 150 + "and " * 50 + "you idiot " + "and " * 50 + "fool"
    assert toxicity.text_features(text, frozenset())[0][3] == 1
    assert toxicity.text_features("you and he and a fool", frozenset())[0][3] == 1 / 5


def test_insults_beside_other_signs_and_near_pronouns():
    # Made-up texts; the insults are there to be found.
    for text in ("¡idiota!", "“idiot”", "idiot—really", "«idiot»", "idiot…"):
        assert toxicity.text_features(text, frozenset())[0][0] == 1, text
    for text in ("you’re idiot", "you m0r0n or", "f**l you"):
        near = toxicity.text_features(text, frozenset())[0][3]
        assert near == (1 / 2 if "’" in text else 1), text
    assert toxicity.text_features("a **bold** f*** word", frozenset())[0][0] == 0
