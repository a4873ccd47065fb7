"""The line model against enumeration of all states, and its accuracy on documents it has not seen."""

import itertools
import os

import numpy as np

from dimforge.llm import line_quality
from dimforge.llm.line_quality import LineModel


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    features, lines = rng.normal(size=(9, 4)), np.array([1, 5, 3])
    model = LineModel(rng.normal(size=4), 0.7)
    good, agreeing = model.marginals(features, lines, np.ones(3))
    expected, expected_agreeing, first = [], 0.0, 0
    for n in lines:
        odds = features[first : first + n] @ model.weights
        total, sums, agree = 0.0, np.zeros(n), 0.0
        for states in itertools.product((0, 1), repeat=n):
            same = sum(a == b for a, b in zip(states, states[1:]))
            weight = np.exp(np.dot(states, odds) - model.agree * (n - 1 - same))
            total, sums, agree = total + weight, sums + weight * np.array(states), agree + weight * same
        expected += list(sums / total)
        expected_agreeing += agree / total
        first += n
    assert np.allclose(good, expected) and np.isclose(agreeing, expected_agreeing)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = line_quality.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "\n \n", "a"), (4, "A line.\nB line.", "a"), (4, "A line.\nB line.", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = LineModel(np.ones(3 * line_quality.LINE_FEATURES), 1.0)
    scores = [(r.doc_id, r.predicted) for r in line_quality.score_documents(docs, model).collect()]
    assert scores == [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1)]
    kept = line_quality.keep_good_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == 2
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.train(docs, labels).score(["A line."]) == [0.5]
    assert line_quality.score_documents(docs.limit(0), model).count() == 0


def test_training_skips_contradictions_and_takes_some_lines_of_very_long_texts(spark, monkeypatch):
    # Made-up texts: documents 1 to 40 are good or bad by their lines, 41 is labelled both ways.
    good, bad = "This is a whole sentence.\n", "## ** 00 $$ 00\n"
    rows = [(i, (good if i % 2 else bad) * (5000 if i < 5 else 3)) for i in range(1, 41)] + [(41, bad), (42, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = [(i, i % 2) for i in range(1, 41)] + [(41, 0), (41, 1), (42, 1), (7, None)]
    seen, fit = [], line_quality.fit
    monkeypatch.setattr(line_quality, "fit", lambda features, lines, labels: seen.extend(lines) or fit(features, lines, labels))
    model = line_quality.train(docs, spark.createDataFrame(marks, "doc_id long, quality int"))
    assert max(seen) == line_quality.TRAINING_LINES and sorted(set(seen)) == [3, line_quality.TRAINING_LINES]
    low, high = model.score([bad * 3, good * 3])
    assert low < 0.3 < high
