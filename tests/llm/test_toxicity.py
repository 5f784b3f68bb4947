import os
import random

import numpy as np
import pytest

from matchform.errors import ConvergenceError
from matchform.llm import ordinal, queries, toxicity
from tests.llm.support import documents, generate_text, stored, with_conflicting_columns

# Made-up insults.
INSULTS = ["blorf", "snark", "grützel"]


def generate_toxic_text(seed: int, n_insults: int) -> str:
    return " ".join(
        [generate_text(seed, 40), *random.Random(seed).choices(INSULTS, k=n_insults)]
    )


def simulate_ordinal_data(n_rows: int) -> tuple[ordinal.SparseRows, np.ndarray]:
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n_rows, 3)) * (rng.random((n_rows, 3)) < 0.5)
    ranks = np.digitize(matrix @ [2, -1, 0] + rng.logistic(size=n_rows), [-1, 0.5, 2])
    return (
        ordinal.SparseRows(matrix.shape, *matrix.nonzero(), matrix[matrix != 0]),
        ranks,
    )


def scores(df, model) -> list[tuple]:
    return (
        toxicity.score_severity(df, model)
        .select("grade", "severity", "p_toxic")
        .collect()
    )


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    features, ranks = simulate_ordinal_data(200)
    point = np.array([0.3, -0.2, 0.1, -1.0, 0.2, 1.5])

    def loss(parameters: np.ndarray) -> float:
        probs = ordinal.grade_probabilities(
            features.times(parameters[:3]), parameters[3:]
        )
        return -np.log(probs[np.arange(len(ranks)), ranks]).sum()

    value, gradient = ordinal.loss_and_gradient(features, ranks, point)
    numeric_grad = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert (value, *gradient) == pytest.approx((loss(point), *numeric_grad), rel=1e-5)


def test_fit_recovers_shared_weights_and_ordered_thresholds(monkeypatch):
    features, ranks = simulate_ordinal_data(40_000)
    weights, thresholds = ordinal.fit_ordinal(features, ranks, penalty=200)
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -1, 0.5, 2], abs=0.12)
    assert weights[2] == 0
    monkeypatch.setattr(ordinal, "MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        ordinal.fit_ordinal(features, ranks, penalty=200)


def test_model_learns_annotated_grades_and_severity_increases_with_grade(spark):
    counts = [0, 2, 7, 25]
    docs_df = documents(
        spark, [generate_toxic_text(n, counts[n % 4]) for n in range(240)]
    )
    labels_df = spark.createDataFrame(
        [(n, n % 4) for n in range(240)], "doc_id long, grade int"
    )
    model = toxicity.fit_severity(docs_df, labels_df, "grade")
    unseen_texts = [
        generate_toxic_text(999, n).upper().replace(" ", "—") for n in counts
    ]
    grades, severities, _ = zip(*scores(documents(spark, unseen_texts), model))
    assert grades == (0, 1, 2, 3)
    assert severities == pytest.approx(grades, abs=0.25)


def test_fitting_and_scoring_handle_edge_cases(spark):
    texts = [
        None,
        "",
        "?!",
        *(generate_toxic_text(n, 3 * (n % 2)) for n in range(3, 80)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, lang=None), "severity", "order"
    )
    labels = [(n, n % 2) for n in range(3, 80)] + [
        (0, 1),
        (4, None),
        (5, 0),
        (None, 1),
        (500, 1),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int"), "text"
    )
    model = toxicity.fit_severity(
        docs_df.union(docs_df), labels_df, "toxic", toxicity.grade_by_markers
    )
    actual = scores(docs_df, model)
    assert actual[:3] == [(0, 0.0, 0.0)] * 3
    assert [row.grade for row in actual[3:]] == [n % 2 for n in range(3, 80)]

    long_text = generate_text(1, 300_000)
    actual = scores(
        documents(spark, [long_text, f"{long_text} {generate_toxic_text(1, 9)}"]), model
    )
    assert [row.grade for row in actual] == [0, 1]
    assert scores(docs_df.limit(0), model) == []
    for non_toxic_df in (labels_df.limit(0), labels_df.where("toxic = 0")):
        zero_model = toxicity.fit_severity(
            docs_df, non_toxic_df, "toxic", toxicity.grade_by_markers
        )
        assert set(scores(docs_df, zero_model)) == {(0, 0.0, 0.0)}


def test_held_out_documents_are_flagged_correctly(spark, sample):
    folder = os.path.join(os.path.dirname(sample), "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 4 > 0")
    model = toxicity.fit_severity(
        docs_df, train_labels_df, "toxic", toxicity.grade_by_markers
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    held_out_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    scored = (
        toxicity.score_severity(held_out_df, model).select("toxic", "grade").toPandas()
    )
    flag_rates = (scored.grade > 0).groupby(scored.toxic).mean()
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_query_scores_every_document(spark, sample):
    actual = {
        row.doc_id: row for row in queries.toxic_severity(spark, sample).collect()
    }
    assert len(actual) == len(stored(sample, "documents"))
    assert all(row.toxic == (row.p_toxic > 0.5) for row in actual.values())
    is_correct = [
        actual[row["doc_id"]].toxic == row["toxic"] for row in stored(sample, "labels")
    ]
    assert np.mean(is_correct) >= 0.95
